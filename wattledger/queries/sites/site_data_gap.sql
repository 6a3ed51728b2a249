-- uses: metered_days, host_energy
WITH compared AS (
    SELECT period, datacenter, it_energy, building_energy,
           count(servername) AS host_count, coalesce(sum(energy_mwh), 0) AS bottom_up_mwh
    FROM metered_days LEFT JOIN host_energy USING (period, datacenter)
    GROUP BY ALL
)
SELECT *,
       if(abs(it_energy - bottom_up_mwh) <= 1e-12, 0, it_energy - bottom_up_mwh) AS gap_mwh,
       gap_mwh / nullif(it_energy, 0) AS gap_share
FROM compared
