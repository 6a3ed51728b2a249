-- uses: workload_energy, overhead_pools
SELECT workload.*,
       energy_mwh / nullif(group_mwh, 0) AS workload_share,
       workload_share * it_pool_mwh AS it_overhead_mwh,
       workload_share * building_pool_mwh AS building_overhead_mwh,
       energy_mwh + it_overhead_mwh + building_overhead_mwh AS total_mwh,
       loc_m * total_mwh AS location_tco2e,
       mar_m * total_mwh AS market_tco2e
FROM workload_energy AS workload
LEFT JOIN overhead_pools AS pool USING (period, datacenter, type)
LEFT JOIN factors ON country = pool.locationname
