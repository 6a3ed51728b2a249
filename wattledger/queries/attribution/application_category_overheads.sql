-- uses: application_energy, gap_by_fractions
WITH shares AS (
    SELECT period, datacenter, application,
           instances / nullif(sum(instances) OVER (PARTITION BY period, datacenter), 0)
               AS instance_share
    FROM application_energy WHERE application IS NOT NULL
)
SELECT period, datacenter, application, type, instance_share,
       instance_share * type_gap_mwh AS overhead_mwh
FROM shares JOIN gap_by_fractions USING (period, datacenter)
