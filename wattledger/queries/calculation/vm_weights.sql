-- uses: power_factor_scores
SELECT vms.period, vms.servername, vm_name, cpu_cores, clustername, cpu_util,
       coalesce(score.pf, 0) AS pf,
       cpu_cores * coalesce(score.pf, 0) AS weight
FROM vms
LEFT JOIN servers USING (period, servername)
LEFT JOIN power_factor_scores AS score
       ON score.servername = vm_name AND last_day(score.period) = last_day(vms.period)
