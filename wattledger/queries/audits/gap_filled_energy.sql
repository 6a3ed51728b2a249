WITH observed AS (
    SELECT servername, epoch_us(ts) // 1200000000 AS slot, avg(averageconsumedwatts) AS watts
    FROM readings WHERE servername IS NOT NULL AND averageconsumedwatts > 0 GROUP BY ALL
),
gaps AS (
    SELECT servername, lag(slot) OVER past AS left_slot, lag(watts) OVER past AS left_watts,
           slot AS right_slot, watts AS right_watts
    FROM observed WINDOW past AS (PARTITION BY servername ORDER BY slot)
    QUALIFY right_slot - left_slot BETWEEN 2 AND 7
),
grid AS (
    SELECT servername, slot, watts, false AS filled FROM observed
    UNION ALL
    SELECT servername, slot,
           left_watts + (right_watts - left_watts) * (slot - left_slot) / (right_slot - left_slot),
           true
    FROM (SELECT *, unnest(range(left_slot + 1, right_slot)) AS slot FROM gaps)
)
SELECT DATE '1970-01-01' + (slot // 72)::INTEGER AS period, servername,
       count(*) FILTER (NOT filled) AS observed_slots,
       count(*) FILTER (filled) AS filled_slots,
       sum(watts / 3 / 1e6) AS energy_mwh
FROM grid GROUP BY ALL
