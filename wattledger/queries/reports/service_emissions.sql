-- uses: workload_emissions, service_shares
SELECT period, service, count(DISTINCT vm_name) AS vm_count,
       sum(total_mwh / sharers) AS total_mwh,
       sum(location_tco2e / sharers) AS location_tco2e,
       sum(market_tco2e / sharers) AS market_tco2e
FROM workload_emissions JOIN service_shares USING (period, vm_name)
GROUP BY period, service
