-- uses: conserved_workload_energy, host_energy, site_data_gap, site_factors
WITH hosts AS (
    SELECT period, servername, type,
           sum(coalesce(rated_watts, 0)) OVER (PARTITION BY period, datacenter, type)
               / nullif(sum(rated_watts) OVER (PARTITION BY period, datacenter), 0) AS type_share
    FROM host_energy
)
SELECT period, servername, vm_name, datacenter, type, energy_mwh,
       energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY period, datacenter, type), 0)
           AS workload_share,
       workload_share * type_share * (it_energy + building_energy) AS total_mwh,
       total_mwh * loc_m AS location_tco2e,
       total_mwh * mar_m AS market_tco2e
FROM conserved_workload_energy
JOIN hosts USING (period, servername)
LEFT JOIN site_data_gap USING (period, datacenter)
LEFT JOIN site_factors USING (period, datacenter)
