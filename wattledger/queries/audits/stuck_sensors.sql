WITH hours AS (
    SELECT servername, epoch_us(ts) // 3600000000 AS hour, any_value(averageconsumedwatts) AS watts,
           min(ts) AS begins, max(ts) AS ends, count(*) AS polls
    FROM readings WHERE servername IS NOT NULL AND averageconsumedwatts IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT averageconsumedwatts) = 1
),
marked AS (
    SELECT *, lag((hour + 1, watts)) OVER (PARTITION BY servername ORDER BY hour)
                  IS DISTINCT FROM (hour, watts) AS starts_run
    FROM hours
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY servername ORDER BY hour) AS run
    FROM marked
)
SELECT servername, watts, min(begins) AS first_ts, max(ends) AS last_ts, count(*) AS hour_count,
       sum(polls)::BIGINT AS reading_count
FROM numbered GROUP BY servername, watts, run HAVING count(*) >= 6
