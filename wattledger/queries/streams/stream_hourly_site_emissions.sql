-- uses: location_factor_choice
WITH server_hours AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS period, servername,
           to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
           avg(averageconsumedwatts) / 1e6 AS mwh
    FROM readings WHERE averageconsumedwatts > 0 GROUP BY ALL
),
places AS (
    SELECT period, servername, min(datacenter) AS datacenter
    FROM servers WHERE datacenter IS NOT NULL GROUP BY ALL
)
SELECT hour_start, datacenter, count(*) AS server_count, sum(mwh) AS energy_mwh,
       sum(mwh * factor) AS location_tco2e
FROM server_hours
JOIN places USING (period, servername)
LEFT JOIN location_factor_choice USING (period, datacenter)
GROUP BY ALL
