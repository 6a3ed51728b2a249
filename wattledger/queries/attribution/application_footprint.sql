-- uses: application_overheads, site_factors
SELECT period, datacenter, application, instances, energy_mwh,
       it_by_instances AS it_overhead_mwh,
       building_by_instances AS building_overhead_mwh,
       energy_mwh + it_overhead_mwh + building_overhead_mwh AS total_mwh,
       total_mwh * loc_m AS location_tco2e,
       total_mwh * mar_m AS market_tco2e
FROM application_overheads LEFT JOIN site_factors USING (period, datacenter)
