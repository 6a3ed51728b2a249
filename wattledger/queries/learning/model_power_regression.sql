-- uses: training_pairs
SELECT model, count(*) AS pair_count, count(DISTINCT servername) AS server_count,
       regr_intercept(watts, cpu_util) AS idle_watts,
       regr_slope(watts, cpu_util) AS watts_per_point,
       if(count(DISTINCT watts) > 1, regr_r2(watts, cpu_util), NULL) AS r_squared
FROM training_pairs WHERE model IS NOT NULL
GROUP BY model HAVING count(*) >= 30 AND count(DISTINCT cpu_util) > 1
