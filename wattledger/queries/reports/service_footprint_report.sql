-- uses: workload_emissions, service_shares
WITH portions AS (
    SELECT period, service, datacenter, clustername, servername, vm_name,
           COLUMNS('^(energy|total)_mwh$|_tco2e$') / coalesce(sharers, 1)
    FROM workload_emissions LEFT JOIN service_shares USING (period, vm_name)
)
SELECT date_trunc('month', period)::DATE AS month_start,
       CASE grouping(datacenter, clustername, servername)
            WHEN 7 THEN 'service' WHEN 3 THEN 'site' WHEN 1 THEN 'cluster'
            ELSE 'server' END AS level,
       service, datacenter, clustername, servername,
       count(DISTINCT period) AS day_count,
       count(DISTINCT vm_name) AS vm_count,
       if(abs(sum(COLUMNS('_mwh$|_tco2e$'))) <= 1e-12, 0, sum(COLUMNS('_mwh$|_tco2e$')))
FROM portions
GROUP BY month_start, service, ROLLUP (datacenter, clustername, servername)
