-- The standard power curve: a step holds the loads above `above` and up to `upper_bound`.
SELECT coalesce(lag(upper_bound) OVER (ORDER BY upper_bound), '-inf'::DOUBLE) AS above,
       upper_bound,
       pf::DOUBLE AS pf
FROM (VALUES (5, 0.30), (15, 0.42), (25, 0.46), (35, 0.51), (45, 0.56), (55, 0.61),
             (65, 0.68), (75, 0.74), (85, 0.82), (95, 0.91), (100, 1.00)) AS steps(upper_bound, pf)
