-- uses: rated_host_energy, interval_energy, daily_server_power
SELECT model, count(*) AS host_days,
       sum(measured.energy_mwh) AS interval_mwh,
       sum(avg_watts * 24 / 1e6) AS extrapolated_mwh,
       sum(rated.energy_mwh) AS rated_mwh,
       rated_mwh / nullif(extrapolated_mwh, 0) AS rated_ratio,
       sum(abs(rated.energy_mwh - avg_watts * 24 / 1e6)) / nullif(extrapolated_mwh, 0)
           AS rated_error
FROM rated_host_energy AS rated
JOIN interval_energy AS measured USING (period, servername)
JOIN daily_server_power USING (period, servername)
WHERE rated_watts > 0
GROUP BY model
