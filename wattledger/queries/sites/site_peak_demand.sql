-- uses: host_rated_power
WITH slots AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS period, servername,
           to_timestamp(epoch_us(ts) // 1200000000 * 1200) AS peak_start,
           avg(averageconsumedwatts) AS watts
    FROM readings WHERE averageconsumedwatts > 0 GROUP BY ALL
)
SELECT period, datacenter, peak_start, sum(watts) AS peak_watts, count(*) AS server_count,
       sum(rated_watts) AS rated_watts
FROM slots JOIN host_rated_power USING (period, servername)
WHERE datacenter IS NOT NULL
GROUP BY period, datacenter, peak_start
QUALIFY row_number() OVER (
    PARTITION BY period, datacenter ORDER BY round(peak_watts, 6) DESC, peak_start) = 1
