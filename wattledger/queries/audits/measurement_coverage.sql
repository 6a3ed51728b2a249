-- uses: server_energy
SELECT *, measured_mwh / nullif(energy_mwh, 0) AS measured_share
FROM (
    SELECT period, datacenter,
           count(DISTINCT servername) AS server_count,
           count(DISTINCT servername) FILTER (origin = 'actual') AS measured_servers,
           count(DISTINCT servername)
               FILTER (origin = 'actual' AND (measured_minutes IS NULL OR measured_minutes < 720))
               AS thin_servers,
           count(DISTINCT servername) FILTER (origin = 'rated')
               - count(DISTINCT servername) FILTER (origin = 'rated' AND energy_mwh > 0)
               AS blind_servers,
           coalesce(sum(energy_mwh), 0) AS energy_mwh,
           coalesce(sum(energy_mwh) FILTER (origin = 'actual'), 0) AS measured_mwh
    FROM server_energy GROUP BY period, datacenter
)
