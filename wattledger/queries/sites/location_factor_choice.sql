-- uses: metered_days, valid_candidates
WITH regional AS (
    FROM valid_candidates WHERE source = 'regional'
    QUALIFY row_number() OVER (
        PARTITION BY period, datacenter ORDER BY factor_id NULLS LAST, factor) = 1
),
countrywide AS (
    SELECT datacenter, min(loc_m) AS loc_m FROM sites JOIN factors USING (country) GROUP BY ALL
)
SELECT period, datacenter,
       coalesce(source, if(loc_m IS NULL, NULL, 'national')) AS source,
       factor_id,
       coalesce(factor, loc_m) AS factor
FROM metered_days
LEFT JOIN regional USING (period, datacenter)
LEFT JOIN countrywide USING (datacenter)
