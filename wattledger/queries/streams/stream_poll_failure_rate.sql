-- uses: judged_responses
SELECT to_timestamp((epoch_us(collected_at) // 1200000000 - back) * 1200) AS span_start, hostname,
       count(*) AS poll_count,
       count(*) FILTER (failed) AS failure_count,
       failure_count / poll_count AS failure_rate
FROM (SELECT collected_at, hostname, failed, unnest(range(6)) AS back FROM judged_responses)
GROUP BY 1, 2 HAVING poll_count >= 3 AND 2 * failure_count >= poll_count
