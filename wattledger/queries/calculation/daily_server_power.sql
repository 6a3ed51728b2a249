SELECT CAST(timezone('UTC', ts) AS DATE) AS period,
       servername,
       avg(averageconsumedwatts) AS avg_watts,
       sum(intervalinmin) AS measured_minutes,
       count(*) AS reading_count
FROM readings
GROUP BY ALL
