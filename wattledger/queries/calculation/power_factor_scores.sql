-- uses: power_curve_steps
SELECT period, servername, cpu_util, coalesce(pf, 0) AS pf
FROM utilisation
LEFT JOIN power_curve_steps ON cpu_util > above AND cpu_util <= upper_bound
