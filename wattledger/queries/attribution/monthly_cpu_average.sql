SELECT date_trunc('month', timezone('UTC', ts))::DATE AS period, servername,
       avg(cpu_util) AS cpu_util, count(*) AS sample_count
FROM cpu_samples
WHERE servername IS NOT NULL AND cpu_util BETWEEN 0 AND 100
GROUP BY ALL
