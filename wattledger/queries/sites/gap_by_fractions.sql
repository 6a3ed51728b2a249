-- uses: site_data_gap
WITH declared AS (
    SELECT datacenter, type, sum(fraction) AS fraction
    FROM (SELECT datacenter, unnest(fractions, recursive := true) FROM sites)
    WHERE type IS NOT NULL GROUP BY ALL
)
SELECT period, datacenter, type, fraction, gap_mwh * fraction AS type_gap_mwh
FROM site_data_gap JOIN declared USING (datacenter)
