WITH homes AS (
    SELECT vm_name, period, min(servername) AS host FROM vms
    WHERE vm_name IS NOT NULL AND servername IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT vm_name, homes.period, host, min(clustername) AS clustername, min(datacenter) AS site
    FROM homes LEFT JOIN servers ON servers.period = homes.period AND servername = host
    GROUP BY ALL
)
SELECT new.vm_name, new.period, old.period AS previous_period,
       old.host AS from_host, new.host AS to_host,
       old.clustername AS from_cluster, new.clustername AS to_cluster,
       old.site AS from_site, new.site AS to_site
FROM placed AS new
ASOF JOIN placed AS old ON old.vm_name = new.vm_name AND old.period < new.period
WHERE old.host <> new.host
