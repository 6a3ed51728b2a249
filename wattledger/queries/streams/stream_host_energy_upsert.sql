-- uses: host_energy
WITH counted AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS period, servername,
           count(averageconsumedwatts * intervalinmin) AS usable
    FROM readings GROUP BY ALL
)
SELECT period, servername, datacenter, origin, energy_mwh, coalesce(usable, 0) AS reading_count
FROM host_energy LEFT JOIN counted USING (period, servername)
