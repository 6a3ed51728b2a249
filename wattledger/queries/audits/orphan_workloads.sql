WITH machines AS (
    SELECT period, servername AS host FROM servers
    UNION
    SELECT period, vm_name FROM vms JOIN servers USING (period, servername)
)
SELECT period, 'vm' AS kind, vm_name AS name, servername AS host
FROM vms ANTI JOIN servers USING (period, servername)
WHERE vm_name IS NOT NULL
UNION
SELECT period, 'application', application, host
FROM app_instances ANTI JOIN machines USING (period, host)
WHERE application IS NOT NULL
