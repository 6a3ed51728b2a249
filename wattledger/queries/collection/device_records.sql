WITH latest AS (
    SELECT period, subject AS hostname,
           json_extract(if(json_valid(body), body, NULL), '$[0].device') AS device
    FROM landed_files
    WHERE kind = 'device' AND subject IS NOT NULL
    QUALIFY path = max(path) OVER (PARTITION BY period, subject)
)
SELECT period, hostname,
       coalesce(nullif(device ->> '$.consoleFqdn', ''), nullif(device ->> '$.consoleIpAddress', ''))
           AS console_fqdn,
       nullif(device ->> '$.model.manufacturer.name', '') AS vendor,
       if(json_type(device, '$.model.manufacturer') = 'OBJECT',
          nullif(device ->> '$.model.name', ''), NULL) AS model
FROM latest
