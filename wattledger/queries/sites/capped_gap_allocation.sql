-- uses: host_energy, site_data_gap
WITH hosts AS (
    SELECT period, servername, datacenter, energy_mwh, rated_watts * 24 / 1e6 AS cap_mwh, gap_mwh
    FROM host_energy JOIN site_data_gap USING (period, datacenter)
    WHERE origin = 'rated' AND energy_mwh > 0 AND gap_mwh > 0
),
-- A host is capped if the factor that just takes it to its cap does not yet fill the gap.
judged AS (
    SELECT host.*,
           sum(least(peer.cap_mwh, peer.energy_mwh * host.cap_mwh / host.energy_mwh)
               - peer.energy_mwh) < min(host.gap_mwh) AS capped
    FROM hosts AS host JOIN hosts AS peer USING (period, datacenter)
    GROUP BY ALL
),
remaining AS (
    SELECT *,
           gap_mwh - sum(if(capped, cap_mwh - energy_mwh, 0)) OVER site AS rest_mwh,
           sum(energy_mwh) FILTER (NOT capped) OVER site AS open_mwh
    FROM judged WINDOW site AS (PARTITION BY period, datacenter)
)
SELECT period, servername, datacenter, energy_mwh, cap_mwh,
       if(capped, cap_mwh, energy_mwh * (1 + rest_mwh / open_mwh)) AS adjusted_mwh,
       if(open_mwh IS NULL, rest_mwh, 0) AS unplaced_mwh
FROM remaining
