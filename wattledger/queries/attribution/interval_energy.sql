SELECT CAST(timezone('UTC', ts) AS DATE) AS period, servername,
       sum(averageconsumedwatts * intervalinmin / 60 / 1e6) AS energy_mwh,
       sum(intervalinmin) AS covered_minutes
FROM readings
WHERE servername IS NOT NULL AND averageconsumedwatts IS NOT NULL AND intervalinmin IS NOT NULL
GROUP BY ALL
