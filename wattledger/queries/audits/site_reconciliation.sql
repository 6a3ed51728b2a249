-- uses: metered_days, workload_emissions
SELECT *,
       CASE WHEN metered_mwh IS NULL THEN 'unknown'
            WHEN abs(allocated_mwh - metered_mwh) <= 1e-8 THEN 'balanced'
            WHEN allocated_mwh > metered_mwh THEN 'over' ELSE 'under' END AS status
FROM (
    SELECT period, datacenter, it_energy + building_energy AS metered_mwh,
           count(servername) AS workload_rows,
           count(servername) - count(total_mwh) AS unallocated_rows,
           coalesce(sum(total_mwh), 0) AS allocated_mwh
    FROM metered_days LEFT JOIN workload_emissions USING (period, datacenter)
    GROUP BY ALL
)
