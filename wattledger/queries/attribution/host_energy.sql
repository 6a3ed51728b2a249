-- uses: host_rated_power, rated_host_energy, interval_energy
SELECT period, servername, datacenter, type, clustername, rated.rated_watts,
       if(measured.energy_mwh IS NULL, 'rated', 'actual') AS origin,
       coalesce(measured.energy_mwh, rated.energy_mwh) AS energy_mwh
FROM host_rated_power
JOIN rated_host_energy AS rated USING (period, servername)
LEFT JOIN interval_energy AS measured USING (period, servername)
