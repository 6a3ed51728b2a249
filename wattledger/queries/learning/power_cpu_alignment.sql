WITH samples AS (
    SELECT servername, ts AS sample_ts, max(cpu_util) AS cpu_util
    FROM cpu_samples WHERE cpu_util BETWEEN 0 AND 100 GROUP BY ALL
)
SELECT ts, readings.servername, averageconsumedwatts AS watts, sample_ts, cpu_util
FROM readings
ASOF JOIN samples ON samples.servername = readings.servername AND sample_ts <= ts
WHERE averageconsumedwatts IS NOT NULL AND epoch_us(ts) - epoch_us(sample_ts) <= 3600000000
