-- uses: metered_days
-- The emission factors that are on offer on each metered site-day.
SELECT period, datacenter, source, factor_id, factor
FROM metered_days
JOIN (SELECT datacenter, unnest(candidates, recursive := true) FROM sites) USING (datacenter)
WHERE factor IS NOT NULL
  AND (valid_from IS NULL OR valid_from <= period)
  AND (valid_to IS NULL OR valid_to >= period)
