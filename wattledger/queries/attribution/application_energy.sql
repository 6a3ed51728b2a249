-- uses: conserved_workload_energy, mapped_services
WITH running AS (
    SELECT period, host, application, list(instance_id) AS ids,
           count(*) OVER (PARTITION BY period, host) AS sharers
    FROM mapped_services GROUP BY period, host, application
)
SELECT period, datacenter, application,
       count(*) AS workloads,
       coalesce(list_unique(flatten(list(ids))), 0)::BIGINT AS instances,
       sum(energy_mwh / coalesce(sharers, 1)) AS energy_mwh
FROM (SELECT *, coalesce(vm_name, servername) AS host FROM conserved_workload_energy)
LEFT JOIN running USING (period, host)
GROUP BY period, datacenter, application
