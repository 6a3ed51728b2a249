WITH RECURSIVE stays AS (SELECT DISTINCT servername, vm_name FROM vms WHERE servername IS NOT NULL),
reach AS (
    SELECT DISTINCT servername, servername AS reached FROM stays
    UNION
    SELECT reach.servername, onward.servername
    FROM reach
    JOIN stays AS here ON here.servername = reached
    JOIN stays AS onward ON onward.vm_name = here.vm_name
)
SELECT reach.servername, min(reached) AS domain_name, count(DISTINCT reached) AS host_count,
       count(DISTINCT clustername) AS cluster_count
FROM reach
LEFT JOIN (SELECT DISTINCT servername AS reached, clustername FROM servers) USING (reached)
GROUP BY reach.servername
