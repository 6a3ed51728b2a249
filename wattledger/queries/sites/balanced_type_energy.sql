-- uses: host_energy, metered_days, gap_by_fractions
WITH RECURSIVE cells AS (
    SELECT period, datacenter, type, last_day(period) AS month, it_energy, fraction,
           sum(energy_mwh) AS bottom_up_mwh
    FROM host_energy
    JOIN metered_days USING (period, datacenter)
    JOIN gap_by_fractions USING (period, datacenter, type)
    WHERE it_energy > 0 AND fraction > 0
    GROUP BY ALL HAVING sum(energy_mwh) > 0
),
month_energy AS (
    SELECT datacenter, month, sum(it_energy) AS month_mwh
    FROM (SELECT DISTINCT datacenter, month, period, it_energy FROM cells) GROUP BY ALL
),
month_fractions AS (
    SELECT datacenter, month, sum(fraction) AS all_fractions
    FROM (SELECT DISTINCT datacenter, month, type, fraction FROM cells) GROUP BY ALL
),
scaled AS (
    SELECT 0 AS step, period, datacenter, type, month, it_energy, bottom_up_mwh,
           month_mwh * fraction / all_fractions AS type_target, bottom_up_mwh AS mwh
    FROM cells
    JOIN month_energy USING (datacenter, month)
    JOIN month_fractions USING (datacenter, month)
    UNION ALL
    SELECT step + 1, period, datacenter, type, month, it_energy, bottom_up_mwh, type_target,
           mwh * if(step % 2 = 0,
                    type_target / sum(mwh) OVER (PARTITION BY datacenter, month, type),
                    it_energy / sum(mwh) OVER (PARTITION BY datacenter, period))
    FROM scaled WHERE step < 40
)
SELECT period, datacenter, type, bottom_up_mwh, mwh AS balanced_mwh FROM scaled WHERE step = 40
