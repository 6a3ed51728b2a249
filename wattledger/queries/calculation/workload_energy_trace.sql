-- uses: server_energy, vm_weights, cluster_totals
SELECT period, datacenter, type, clustername, servername, locationname, vm_name,
       energy_mwh AS host_mwh,
       if(is_vm, cluster_mwh, NULL) AS cluster_mwh,
       cpu_cores, cpu_util, pf, weight,
       if(is_vm, cluster_weight, NULL) AS cluster_weight,
       if(clustername IS NULL, energy_mwh, cluster_mwh * weight / nullif(cluster_weight, 0))
           AS energy_mwh
FROM server_energy
LEFT JOIN cluster_totals USING (period, clustername)
LEFT JOIN (SELECT * EXCLUDE (clustername), true AS is_vm FROM vm_weights) USING (period, servername)
