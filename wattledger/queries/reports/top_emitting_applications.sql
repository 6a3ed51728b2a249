-- uses: application_footprint
WITH monthly AS (
    SELECT date_trunc('month', period)::DATE AS month_start, application,
           count(DISTINCT datacenter) AS site_count,
           sum(total_mwh) AS total_mwh, sum(location_tco2e) AS location_tco2e
    FROM application_footprint
    WHERE application IS NOT NULL AND location_tco2e IS NOT NULL GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (
           PARTITION BY month_start ORDER BY round(location_tco2e, 9) DESC, application)::INTEGER
           AS position,
       application, site_count, total_mwh, location_tco2e,
       location_tco2e / nullif(sum(location_tco2e) OVER (PARTITION BY month_start), 0)
           AS month_share
FROM monthly
QUALIFY position <= 20
