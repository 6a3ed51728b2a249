-- uses: host_consoles, poll_target_refresh, judged_responses
WITH polls AS (
    SELECT CAST(timezone('UTC', collected_at) AS DATE) AS period, hostname,
           count(*) AS polled, count(metrics) AS answered
    FROM judged_responses GROUP BY ALL
)
SELECT period, hostname,
       coalesce(polled, 0) AS poll_count,
       coalesce(answered, 0) AS reading_count,
       CASE WHEN console_fqdn IS NULL AND vendor IS NULL AND model IS NULL THEN 'no_device'
            WHEN vendor IS NULL THEN 'no_vendor'
            WHEN console_fqdn IS NULL THEN 'no_console'
            WHEN url IS NULL THEN 'unknown_vendor'
            WHEN poll_count = 0 THEN 'not_polled'
            WHEN reading_count = 0 THEN 'no_reading'
            ELSE 'ok' END AS outcome
FROM host_consoles
LEFT JOIN (SELECT period, hostname, url FROM poll_target_refresh) USING (period, hostname)
LEFT JOIN polls USING (period, hostname)
