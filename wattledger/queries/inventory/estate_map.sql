-- uses: host_rated_power
WITH machines AS (
    SELECT period, servername, vm_name, vm_name AS host FROM vms WHERE vm_name IS NOT NULL
    UNION
    SELECT period, servername, NULL, servername FROM host_rated_power
)
SELECT period, hardware_key, model, servername, vm_name, application, instance_id
FROM host_rated_power
JOIN machines USING (period, servername)
LEFT JOIN app_instances USING (period, host)
UNION
SELECT NULL, hardware_key, model, NULL, NULL, NULL, NULL
FROM hardware ANTI JOIN host_rated_power USING (hardware_key)
