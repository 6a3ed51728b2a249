-- uses: host_energy
WITH idle AS (
    SELECT date_trunc('month', timezone('UTC', ts))::DATE AS month_start, servername,
           count(*) AS sample_count, avg(cpu_util) AS mean_cpu
    FROM cpu_samples WHERE cpu_util BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING count(*) >= 100 AND 20 * count(*) FILTER (cpu_util <= 5) >= 19 * count(*)
)
SELECT idle.*, count(*) AS host_days, count(*) FILTER (origin = 'actual') AS measured_days,
       sum(energy_mwh) AS energy_mwh
FROM idle
JOIN host_energy AS host
  ON host.servername = idle.servername AND date_trunc('month', period) = month_start
GROUP BY ALL
