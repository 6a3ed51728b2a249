WITH kinds AS (SELECT period, datacenter, type, sum(watts) AS watts FROM servers GROUP BY ALL),
wholes AS (SELECT period, datacenter, sum(watts) AS site_watts FROM servers GROUP BY ALL)
SELECT kinds.*, site_watts, watts / nullif(site_watts, 0) AS type_share
FROM kinds LEFT JOIN wholes USING (period, datacenter)
