SELECT *
FROM (
    SELECT DISTINCT period, host, application, instance_id,
           coalesce(is_infrastructure, false) AS is_infrastructure
    FROM app_instances WHERE host IS NOT NULL AND application IS NOT NULL
)
QUALIFY NOT is_infrastructure OR bool_and(is_infrastructure) OVER (PARTITION BY period, host)
