-- uses: host_rated_power, machine_utilisation, mapped_services
WITH homes AS (
    SELECT period, vm_name, servername, max(cpu_cores) AS cores
    FROM vms WHERE vm_name IS NOT NULL AND servername IS NOT NULL
    GROUP BY period, vm_name, servername
    QUALIFY servername = min(servername) OVER (PARTITION BY period, vm_name)
),
demands AS (
    SELECT period, servername,
           if(cores * cpu_util >= 0, cores * cpu_util / 100, NULL) AS busy,
           if(memory_gb >= 0, memory_gb, NULL) AS memory
    FROM homes
    LEFT JOIN vm_specs USING (vm_name)
    LEFT JOIN machine_utilisation
           ON kind = 'vm' AND name = vm_name AND month_start = date_trunc('month', period)
),
carried AS (
    SELECT period, servername, count(*) AS guests, sum(busy) AS all_busy, sum(memory) AS all_memory,
           count(busy + memory) < count(*) AS unknown
    FROM demands GROUP BY ALL
)
SELECT host.period, servername, clustername,
       coalesce(guests, 0) AS vm_count,
       coalesce(all_busy, 0) AS core_demand,
       0.8::DOUBLE * physical_cores AS core_limit,
       coalesce(all_memory, 0) AS memory_demand,
       0.8::DOUBLE * memory_gb AS memory_limit,
       core_limit IS NULL OR memory_limit IS NULL OR coalesce(unknown, false)
           OR round(core_demand, 6) > round(core_limit, 6)
           OR round(memory_demand, 6) > round(memory_limit, 6)
           OR working IS NOT NULL
           OR (vm_count = 0 AND coalesce(cpu_util > 5, true)) AS locked
FROM host_rated_power AS host
LEFT JOIN carried USING (period, servername)
LEFT JOIN hardware_specs USING (hardware_key)
LEFT JOIN (
    SELECT DISTINCT period, host AS servername, true AS working
    FROM mapped_services WHERE NOT is_infrastructure
) USING (period, servername)
LEFT JOIN machine_utilisation
       ON kind = 'host' AND name = servername AND month_start = date_trunc('month', host.period)
