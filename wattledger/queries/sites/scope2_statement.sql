-- uses: metered_days, site_factors
SELECT date_trunc('month', period)::DATE AS month_start, country,
       count(*) AS site_days,
       sum(mwh) AS metered_mwh,
       sum(mwh * coalesce(loc_m, 0)) AS location_tco2e,
       sum(mwh * coalesce(mar_m, 0)) AS market_tco2e,
       sum(if(loc_m IS NULL, mwh, 0)) AS location_uncovered_mwh,
       sum(if(mar_m IS NULL, mwh, 0)) AS market_uncovered_mwh
FROM (SELECT *, coalesce(it_energy, 0) + coalesce(building_energy, 0) AS mwh FROM metered_days)
JOIN site_factors USING (period, datacenter)
LEFT JOIN sites USING (datacenter)
GROUP BY ALL
