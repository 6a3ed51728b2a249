SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS period, servername
FROM readings WHERE servername IS NOT NULL AND averageconsumedwatts IS NOT NULL
