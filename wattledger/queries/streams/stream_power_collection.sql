-- uses: judged_responses, polled_readings, poll_failures, poll_target_refresh
WITH answers AS (
    SELECT *, 'reading' AS answer FROM polled_readings
    UNION ALL BY NAME
    SELECT collected_at AS ts, servername, error_code, 'failed' AS answer FROM poll_failures
    UNION ALL BY NAME
    SELECT collected_at AS ts, hostname AS servername, 'no_metrics' AS answer
    FROM judged_responses WHERE metrics IS NULL AND NOT failed
),
dated AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM answers)
SELECT ts, servername, answer AS outcome, vendor, minconsumedwatts, averageconsumedwatts,
       maxconsumedwatts, intervalinmin, error_code
FROM dated JOIN poll_target_refresh ON period = day AND hostname = servername
UNION ALL BY NAME
SELECT ts, servername,
       if(day IN (SELECT period FROM landed_files WHERE kind = 'server_page'),
          'unlisted', 'waiting') AS outcome
FROM dated ANTI JOIN poll_target_refresh ON period = day AND hostname = servername
