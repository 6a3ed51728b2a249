-- uses: workload_emissions
SELECT date_trunc('month', period)::DATE AS month_start,
       CASE grouping(datacenter, clustername, servername)
            WHEN 7 THEN 'estate' WHEN 3 THEN 'site' WHEN 1 THEN 'cluster'
            ELSE 'server' END AS level,
       datacenter, clustername, servername,
       count(*) AS workload_rows,
       sum(energy_mwh) AS energy_mwh,
       sum(total_mwh) AS total_mwh,
       sum(location_tco2e) AS location_tco2e,
       sum(market_tco2e) AS market_tco2e
FROM workload_emissions
GROUP BY month_start, ROLLUP (datacenter, clustername, servername)
