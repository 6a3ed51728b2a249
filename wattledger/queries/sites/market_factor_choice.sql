-- uses: metered_days, valid_candidates
WITH chosen AS (
    SELECT *, list_position(['certificate', 'contract', 'supplier', 'residual_mix', 'grid_average',
                             'international'], source) AS preference
    FROM valid_candidates WHERE preference > 0
    QUALIFY row_number() OVER (
        PARTITION BY period, datacenter ORDER BY preference, factor_id NULLS LAST, factor) = 1
)
SELECT period, datacenter, source, factor_id, factor
FROM metered_days LEFT JOIN chosen USING (period, datacenter)
