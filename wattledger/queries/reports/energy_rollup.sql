-- uses: host_energy
WITH grains AS (SELECT *, unnest(['day', 'week', 'year']) AS grain FROM host_energy)
SELECT grain, date_trunc(grain, period)::DATE AS period_start, servername,
       count(*) AS host_days,
       sum(energy_mwh) AS energy_mwh,
       sum(if(origin = 'actual', energy_mwh, 0)) AS measured_mwh
FROM grains
GROUP BY grain, period_start, ROLLUP (servername)
