-- uses: rated_host_energy, learned_power_curve
SELECT period, servername, type, cpu_util,
       rated.pf AS standard_pf,
       coalesce(curve.learned_pf, rated.pf) AS learned_pf,
       energy_mwh AS standard_mwh,
       coalesce(coalesce(curve.learned_pf, rated.pf) * rated.rated_watts * 24 / 1e6, 0)
           AS learned_mwh
FROM rated_host_energy AS rated
JOIN host_rated_power USING (period, servername)
LEFT JOIN power_curve_steps ON cpu_util > above AND cpu_util <= upper_bound
LEFT JOIN learned_power_curve AS curve USING (type, upper_bound)
