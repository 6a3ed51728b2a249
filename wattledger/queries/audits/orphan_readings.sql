-- uses: daily_server_power
WITH orphans AS (
    SELECT *,
           split_part(translate(trim(servername, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz'), '.', 1) AS tidy
    FROM daily_server_power ANTI JOIN servers USING (period, servername)
    WHERE servername IS NOT NULL AND avg_watts IS NOT NULL
),
explained AS (
    SELECT *,
           CASE WHEN EXISTS (FROM servers AS s WHERE s.period = o.period AND s.servername = tidy)
                     THEN 'misspelt'
                WHEN EXISTS (FROM servers AS s WHERE s.servername = o.servername) THEN 'other_days'
                ELSE 'unknown' END AS reason
    FROM orphans AS o
)
SELECT period, servername, reading_count, avg_watts * 24 / 1e6 AS lost_mwh, reason,
       if(reason = 'misspelt', tidy, NULL) AS suggested_name
FROM explained
