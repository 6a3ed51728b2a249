-- uses: server_energy, vm_weights, cluster_totals, workload_energy
WITH guests AS (SELECT period, servername, count(*) AS guest_rows FROM vm_weights GROUP BY ALL),
hosts AS (
    SELECT period, datacenter,
           coalesce(sum(energy_mwh), 0) AS host_mwh,
           coalesce(sum(energy_mwh * (guest_rows - 1)) FILTER (clustername IS NULL), 0)
               AS repeated_mwh,
           coalesce(sum(energy_mwh)
                        FILTER (clustername IS NOT NULL AND coalesce(cluster_weight, 0) = 0), 0)
               AS lost_mwh
    FROM server_energy
    LEFT JOIN guests USING (period, servername)
    LEFT JOIN cluster_totals USING (period, clustername)
    GROUP BY ALL
),
workloads AS (
    SELECT period, datacenter, coalesce(sum(energy_mwh), 0) AS workload_mwh
    FROM workload_energy GROUP BY ALL
)
SELECT hosts.period, hosts.datacenter, host_mwh, workload_mwh, repeated_mwh, lost_mwh,
       if(abs(workload_mwh - host_mwh - repeated_mwh + lost_mwh) <= 1e-12,
          0, workload_mwh - host_mwh - repeated_mwh + lost_mwh) AS shifted_mwh
FROM hosts
JOIN workloads
  ON workloads.period = hosts.period AND workloads.datacenter IS NOT DISTINCT FROM hosts.datacenter
