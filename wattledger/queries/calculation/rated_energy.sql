-- uses: measured_servers, power_factor_scores
SELECT host.period, datacenter, type, clustername, host.servername, locationname, watts, cpu_util,
       coalesce(score.pf, 0) AS pf,
       coalesce(score.pf, 0) * watts * 24 / 1e6 AS energy_mwh
FROM (FROM servers ANTI JOIN measured_servers USING (period, servername)) AS host
LEFT JOIN power_factor_scores AS score
       ON score.servername = host.servername AND last_day(score.period) = last_day(host.period)
WHERE host.servername IS NOT NULL
