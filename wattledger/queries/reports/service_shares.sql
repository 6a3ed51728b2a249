-- uses: vm_services
WITH named AS (
    SELECT DISTINCT import_date AS period, name AS vm_name,
           unnest(json_extract_string(services, '$[*].name')) AS service
    FROM vm_services
)
SELECT *, count(*) OVER (PARTITION BY period, vm_name) AS sharers
FROM named WHERE service IS NOT NULL
