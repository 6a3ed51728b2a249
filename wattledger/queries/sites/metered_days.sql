SELECT period, datacenter, avg(it_energy) AS it_energy, avg(building_energy) AS building_energy
FROM meters WHERE datacenter IS NOT NULL GROUP BY ALL
