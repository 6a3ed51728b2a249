-- uses: workload_energy_trace
SELECT period, datacenter, type, clustername, servername, locationname, vm_name, energy_mwh
FROM workload_energy_trace
