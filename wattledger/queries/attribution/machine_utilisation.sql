-- uses: power_curve_steps
WITH machines AS (
    SELECT date_trunc('month', period)::DATE AS month_start, 'host' AS kind, servername AS name
    FROM servers
    UNION
    SELECT date_trunc('month', period)::DATE, 'vm', vm_name FROM vms
),
reports AS (
    SELECT date_trunc('month', period)::DATE AS month_start, servername AS name,
           avg(cpu_util) AS own
    FROM utilisation WHERE cpu_util BETWEEN 0 AND 100 GROUP BY ALL
),
filled AS (
    SELECT month_start, kind, name,
           coalesce(own, avg(own) OVER (PARTITION BY month_start, kind)) AS cpu_util,
           own IS NULL AS imputed
    FROM machines LEFT JOIN reports USING (month_start, name)
    WHERE name IS NOT NULL
)
SELECT filled.*, coalesce(pf, 0) AS pf
FROM filled LEFT JOIN power_curve_steps ON cpu_util > above AND cpu_util <= upper_bound
