WITH judged AS (
    SELECT ts, servername,
           CASE WHEN row_number() OVER (PARTITION BY to_json(r)) > 1 THEN 'copy'
                WHEN servername IS NULL THEN 'no_name'
                WHEN count(*) OVER (PARTITION BY ts, servername)
                     > count(*) OVER (PARTITION BY to_json(r)) THEN 'conflict'
                WHEN averageconsumedwatts IS NULL OR averageconsumedwatts <= 0 THEN 'no_power'
                WHEN averageconsumedwatts NOT BETWEEN minconsumedwatts AND maxconsumedwatts
                     THEN 'bad_range'
                WHEN intervalinmin IS NULL OR intervalinmin <= 0 THEN 'bad_interval'
                ELSE 'ok' END AS verdict
    FROM readings AS r
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS period, verdict,
       count(*) AS reading_count, count(DISTINCT servername) AS server_count
FROM judged GROUP BY ALL
