-- uses: metered_days
WITH usable AS (FROM metered_days WHERE it_energy > 0 AND building_energy IS NOT NULL)
SELECT today.period, today.datacenter,
       (today.it_energy + today.building_energy) / today.it_energy AS daily_ratio,
       count(*) AS days_in_week,
       sum(past.it_energy + past.building_energy) / sum(past.it_energy) AS week_ratio
FROM usable AS today
JOIN usable AS past
  ON past.datacenter = today.datacenter AND today.period - past.period BETWEEN 0 AND 6
GROUP BY ALL
