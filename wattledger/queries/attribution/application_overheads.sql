-- uses: application_energy, site_data_gap
WITH claims AS (
    SELECT *, if(application IS NULL, 0, energy_mwh) AS claimed_mwh FROM application_energy
),
shares AS (
    SELECT *,
           instances / nullif(sum(instances) OVER site, 0) AS by_instances,
           claimed_mwh / nullif(sum(claimed_mwh) OVER site, 0) AS by_energy
    FROM claims WINDOW site AS (PARTITION BY period, datacenter)
)
SELECT period, datacenter, application, instances, energy_mwh,
       by_instances * gap_mwh AS it_by_instances,
       by_instances * building_energy AS building_by_instances,
       by_energy * gap_mwh AS it_by_energy,
       by_energy * building_energy AS building_by_energy
FROM shares LEFT JOIN site_data_gap USING (period, datacenter)
