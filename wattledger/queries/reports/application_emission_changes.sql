-- uses: application_footprint
WITH weekly AS (
    SELECT date_trunc('week', period)::DATE AS week_start, application,
           count(DISTINCT period) AS day_count,
           sum(total_mwh) / day_count AS daily_mwh,
           sum(location_tco2e) / day_count AS daily_tco2e
    FROM application_footprint
    WHERE application IS NOT NULL AND location_tco2e IS NOT NULL GROUP BY 1, 2
)
SELECT this.*,
       this.daily_mwh / prior.daily_mwh AS energy_ratio,
       this.daily_tco2e / prior.daily_tco2e AS emission_ratio,
       emission_ratio / energy_ratio AS intensity_ratio
FROM weekly AS this
LEFT JOIN weekly AS prior
       ON prior.application = this.application AND prior.week_start = this.week_start - 7
      AND least(this.daily_mwh, this.daily_tco2e, prior.daily_mwh, prior.daily_tco2e) > 0
