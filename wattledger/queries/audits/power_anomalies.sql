-- uses: daily_server_power
WITH days AS (
    SELECT *, isodow(period) > 5 AS weekend FROM daily_server_power
    WHERE servername IS NOT NULL AND avg_watts > 0
),
norms AS (
    SELECT servername, weekend, median(avg_watts) AS typical_watts,
           greatest(0.05 * typical_watts, 1.4826 * mad(avg_watts)) AS spread_watts
    FROM days GROUP BY servername, weekend HAVING count(*) >= 5
)
SELECT period, servername, avg_watts, typical_watts, spread_watts,
       (avg_watts - typical_watts) / spread_watts AS score
FROM days JOIN norms USING (servername, weekend)
WHERE abs(round(score, 6)) > 4
