-- uses: server_energy
SELECT period, datacenter, type, locationname, sum(energy_mwh) AS group_mwh
FROM server_energy GROUP BY ALL
