-- uses: workload_emissions, learned_power_curve, power_curve_steps
WITH loads AS (
    SELECT last_day(period) AS month, servername AS machine, upper_bound, pf
    FROM utilisation LEFT JOIN power_curve_steps ON cpu_util > above AND cpu_util <= upper_bound
),
hosts AS (
    SELECT period, datacenter, type, clustername, servername, locationname,
           coalesce(avg_watts, coalesce(learned_pf, pf, 0) * watts) * 24 / 1e6 AS host_mwh
    FROM servers
    LEFT JOIN daily_server_power USING (period, servername)
    LEFT JOIN loads ON machine = if(avg_watts IS NULL, servername, NULL) AND month = last_day(period)
    LEFT JOIN learned_power_curve USING (type, upper_bound)
    WHERE servername IS NOT NULL
),
guests AS (
    SELECT period, servername, vm_name, clustername,
           cpu_cores * coalesce(learned_pf, pf, 0) AS weight
    FROM vms
    LEFT JOIN servers USING (period, servername)
    LEFT JOIN loads ON machine = vm_name AND month = last_day(period)
    LEFT JOIN learned_power_curve USING (type, upper_bound)
),
workloads AS (
    SELECT period, datacenter, type, servername, vm_name,
           if(clustername IS NULL, host_mwh, all_mwh * weight / nullif(all_weight, 0)) AS energy_mwh
    FROM hosts
    LEFT JOIN (SELECT period, clustername, sum(host_mwh) AS all_mwh FROM hosts GROUP BY ALL)
         USING (period, clustername)
    LEFT JOIN (SELECT period, clustername, sum(weight) AS all_weight FROM guests GROUP BY ALL)
         USING (period, clustername)
    LEFT JOIN (SELECT * EXCLUDE (clustername) FROM guests) USING (period, servername)
),
pools AS (
    SELECT period, datacenter, type, locationname AS country, group_mwh,
           (it_energy + building_energy) * type_share AS metered_mwh
    FROM (
        SELECT period, datacenter, type, locationname, sum(host_mwh) AS group_mwh
        FROM hosts GROUP BY ALL
    )
    JOIN meters USING (period, datacenter)
    LEFT JOIN rated_power_split USING (period, datacenter, type)
),
both_ways AS (
    SELECT period, datacenter, servername, vm_name, energy_mwh,
           energy_mwh / nullif(group_mwh, 0) * metered_mwh AS total_mwh,
           loc_m * total_mwh AS location_tco2e, mar_m * total_mwh AS market_tco2e
    FROM workloads
    LEFT JOIN pools USING (period, datacenter, type)
    LEFT JOIN factors USING (country)
    UNION ALL BY NAME
    SELECT period, datacenter, servername, vm_name, energy_mwh AS standard_energy_mwh,
           total_mwh AS standard_total_mwh, location_tco2e AS standard_location_tco2e,
           market_tco2e AS standard_market_tco2e
    FROM workload_emissions
)
SELECT period, datacenter, servername, vm_name,
       if(abs(sum(COLUMNS('_mwh$|_tco2e$'))) <= 1e-12, 0, sum(COLUMNS('_mwh$|_tco2e$')))
FROM both_ways
GROUP BY period, datacenter, servername, vm_name
