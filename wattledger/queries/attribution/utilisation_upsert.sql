-- uses: monthly_cpu_average
WITH stored AS (
    SELECT date_trunc('month', period)::DATE AS period, servername,
           avg(cpu_util) AS previous_cpu_util, true AS was_stored
    FROM utilisation WHERE servername IS NOT NULL GROUP BY 1, 2
)
SELECT period, servername, coalesce(cpu_util, previous_cpu_util) AS cpu_util, previous_cpu_util,
       CASE WHEN sample_count IS NULL THEN 'kept' WHEN was_stored THEN 'updated'
            ELSE 'inserted' END AS action
FROM stored FULL JOIN monthly_cpu_average USING (period, servername)
