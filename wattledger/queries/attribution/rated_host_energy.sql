-- uses: host_rated_power, machine_utilisation
SELECT period, servername, model, rated_watts, cpu_util, imputed, pf,
       coalesce(pf * rated_watts * 24 / 1e6, 0) AS energy_mwh
FROM host_rated_power
JOIN machine_utilisation
  ON kind = 'host' AND name = servername AND month_start = date_trunc('month', period)
