-- uses: host_energy, machine_utilisation
WITH hosts AS (
    SELECT *, coalesce('cluster ' || clustername, 'host ' || servername) AS pool FROM host_energy
),
guests AS (
    SELECT period, servername, vm_name, pool,
           greatest(coalesce(max(cpu_cores), 0), 0) * pf AS weight
    FROM vms
    JOIN hosts USING (period, servername)
    JOIN machine_utilisation
      ON kind = 'vm' AND name = vm_name AND month_start = date_trunc('month', period)
    GROUP BY period, servername, vm_name, pool, pf
),
split AS (
    FROM (SELECT period, pool, sum(energy_mwh) AS mwh FROM hosts GROUP BY ALL)
    JOIN (SELECT period, pool, sum(weight) AS total FROM guests GROUP BY ALL) USING (period, pool)
    WHERE total > 0
)
SELECT period, servername, vm_name, datacenter, clustername,
       coalesce(mwh * weight / total, 0) AS energy_mwh
FROM hosts JOIN split USING (period, pool) LEFT JOIN guests USING (period, servername)
UNION ALL
SELECT period, servername, NULL, datacenter, clustername, energy_mwh
FROM hosts ANTI JOIN split USING (period, pool)
