-- uses: host_rated_power
WITH changes AS (
    SELECT *,
           lag((period + 1, datacenter, clustername, type, rated_watts))
               OVER (PARTITION BY servername ORDER BY period)
               IS DISTINCT FROM (period, datacenter, clustername, type, rated_watts) AS changed
    FROM host_rated_power
),
runs AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY servername ORDER BY period) AS run
    FROM changes
)
SELECT servername, min(period) AS valid_from, max(period) AS valid_to,
       datacenter, clustername, type, rated_watts,
       max(period) = (SELECT max(period) FROM servers) AS is_current
FROM runs GROUP BY servername, run, datacenter, clustername, type, rated_watts
