-- uses: training_pairs, power_curve_steps
WITH steps AS (
    SELECT type, upper_bound, count(*) AS pair_count, avg(watts / rated_watts) AS observed_pf
    FROM training_pairs JOIN power_curve_steps ON cpu_util > above AND cpu_util <= upper_bound
    WHERE type IS NOT NULL GROUP BY ALL
),
stretches AS (
    SELECT type, low.upper_bound AS low_bound, high.upper_bound AS high_bound,
           sum(step.pair_count * step.observed_pf) / sum(step.pair_count) AS pooled
    FROM steps AS step JOIN steps AS low USING (type) JOIN steps AS high USING (type)
    WHERE step.upper_bound BETWEEN low.upper_bound AND high.upper_bound
    GROUP BY ALL
)
SELECT type, upper_bound, pair_count, observed_pf, min(highest) AS learned_pf
FROM (
    SELECT steps.*, high_bound, max(pooled) AS highest
    FROM steps JOIN stretches USING (type)
    WHERE upper_bound BETWEEN low_bound AND high_bound GROUP BY ALL
)
GROUP BY ALL
