WITH marked AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY servername ORDER BY ts) AS silence
    FROM readings WHERE servername IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence >= 3600000000) OVER (PARTITION BY servername ORDER BY ts)
                  AS session
    FROM marked
)
SELECT servername, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS reading_count,
       max(maxconsumedwatts) AS peak_watts
FROM numbered GROUP BY servername, session
