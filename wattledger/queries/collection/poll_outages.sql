-- uses: judged_responses
WITH polls AS (
    SELECT hostname, collected_at, count(metrics) > 0 AS good FROM judged_responses GROUP BY ALL
),
followed AS (
    SELECT *, min(collected_at) FILTER (good)
                  OVER (PARTITION BY hostname ORDER BY collected_at DESC) AS recovered_at
    FROM polls
)
SELECT hostname, min(collected_at) AS started_at, max(collected_at) AS last_failed_at,
       count(*) AS failed_polls, recovered_at
FROM followed WHERE NOT good
GROUP BY hostname, recovered_at HAVING count(*) >= 3
