-- uses: host_energy, host_rated_power, metered_days
WITH site_days AS (
    SELECT *, date_trunc('month', period) AS month,
           it_energy > 0 AND building_energy IS NOT NULL AND bottom_up_mwh > 0 AS donor
    FROM (
        SELECT period, datacenter, sum(energy_mwh) AS bottom_up_mwh
        FROM host_energy WHERE datacenter IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN metered_days USING (period, datacenter)
),
uplifted AS (
    SELECT *,
           sum(it_energy + building_energy) FILTER (donor) OVER site
               / sum(bottom_up_mwh) FILTER (donor) OVER site AS site_uplift,
           sum(it_energy + building_energy) FILTER (donor) OVER estate
               / sum(bottom_up_mwh) FILTER (donor) OVER estate AS estate_uplift
    FROM site_days
    WINDOW site AS (PARTITION BY month, datacenter), estate AS (PARTITION BY month)
),
countries AS (
    SELECT period, datacenter, first(locationname ORDER BY votes DESC, locationname) AS country
    FROM (
        SELECT period, datacenter, locationname, count(*) AS votes
        FROM host_rated_power WHERE locationname IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT period, datacenter, country, bottom_up_mwh,
       CASE WHEN site_uplift IS NOT NULL THEN 'site'
            WHEN estate_uplift IS NOT NULL THEN 'estate' END AS basis,
       coalesce(site_uplift, estate_uplift) AS uplift,
       bottom_up_mwh * uplift AS estimated_mwh,
       estimated_mwh * loc AS location_tco2e,
       estimated_mwh * mar AS market_tco2e
FROM uplifted
LEFT JOIN countries USING (period, datacenter)
LEFT JOIN (SELECT country, min(loc_m) AS loc, min(mar_m) AS mar FROM factors GROUP BY ALL)
     USING (country)
WHERE it_energy IS NULL AND building_energy IS NULL
