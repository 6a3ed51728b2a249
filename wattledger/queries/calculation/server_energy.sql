-- uses: daily_server_power, power_factor_scores
WITH measured AS (FROM daily_server_power WHERE avg_watts IS NOT NULL),
unmeasured AS (
    FROM servers ANTI JOIN measured USING (period, servername) WHERE servername IS NOT NULL
)
SELECT period, 'actual' AS origin, datacenter, type, clustername, servername, locationname,
       avg_watts, measured_minutes, avg_watts * 24 / 1e6 AS energy_mwh
FROM servers
JOIN measured USING (period, servername)
UNION ALL
SELECT host.period, 'rated', datacenter, type, clustername, host.servername, locationname,
       watts, 0, coalesce(pf, 0) * watts * 24 / 1e6
FROM unmeasured AS host
LEFT JOIN power_factor_scores AS score
       ON score.servername = host.servername AND last_day(score.period) = last_day(host.period)
