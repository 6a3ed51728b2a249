-- uses: server_energy, power_csv_load
WITH everything AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS period, servername,
           count(path) AS late_readings, avg(averageconsumedwatts) AS watts
    FROM (FROM readings UNION ALL BY NAME FROM power_csv_load)
    GROUP BY ALL
),
earlier AS (
    SELECT period, servername, origin, sum(energy_mwh) AS mwh FROM server_energy GROUP BY ALL
),
listed AS (SELECT period, servername, count(*) AS listings FROM servers GROUP BY ALL)
SELECT period, servername, late_readings,
       origin AS origin_before,
       if(watts IS NULL, 'rated', 'actual') AS origin_after,
       mwh AS energy_before_mwh,
       coalesce(listings * watts * 24 / 1e6, mwh) AS energy_after_mwh
FROM earlier
JOIN everything USING (period, servername)
JOIN listed USING (period, servername)
WHERE late_readings > 0
