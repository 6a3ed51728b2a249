-- uses: power_cpu_alignment, host_rated_power
-- Pairs of load and power whose watts are possible for the host.
SELECT servername, type, model, rated_watts, watts, cpu_util
FROM (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS period FROM power_cpu_alignment)
JOIN host_rated_power USING (period, servername)
WHERE watts > 0 AND watts <= rated_watts
