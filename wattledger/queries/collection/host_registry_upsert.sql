-- uses: host_consoles
WITH sightings AS (
    SELECT hostname, min(period) AS first_seen, max(period) AS last_seen, count(*) AS days_listed
    FROM host_consoles GROUP BY ALL
),
consoles AS (
    FROM host_consoles WHERE console_fqdn IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY hostname)
)
SELECT sightings.*, console_fqdn, vendor, model,
       last_seen = (SELECT max(period) FROM landed_files WHERE kind = 'server_page') AS active
FROM sightings LEFT JOIN consoles USING (hostname)
