SELECT period, servername, datacenter, locationname, type, clustername, hardware_key, model,
       coalesce(max_watts, watts) AS rated_watts
FROM servers LEFT JOIN hardware USING (hardware_key)
WHERE servername IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY period, servername
    ORDER BY watts DESC NULLS LAST, hardware_key NULLS LAST, datacenter NULLS LAST,
             locationname NULLS LAST, type NULLS LAST, clustername NULLS LAST) = 1
