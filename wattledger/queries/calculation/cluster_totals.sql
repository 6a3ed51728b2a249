-- uses: server_energy, vm_weights
WITH hosts AS (
    SELECT period, clustername, count(*) AS host_rows, sum(energy_mwh) AS cluster_mwh
    FROM server_energy WHERE clustername IS NOT NULL GROUP BY ALL
),
guests AS (
    SELECT period, clustername, count(*) AS listed, sum(weight) AS cluster_weight
    FROM vm_weights GROUP BY ALL
)
SELECT hosts.*, coalesce(listed, 0) AS vm_rows, cluster_weight
FROM hosts LEFT JOIN guests USING (period, clustername)
