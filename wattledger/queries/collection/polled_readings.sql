-- uses: judged_responses
WITH measured AS (
    SELECT collected_at, hostname,
           [coalesce(trunc(try_cast(metrics ->> member AS DECIMAL(38, 12))), 0)::DOUBLE
            FOR member IN ['MinConsumedWatts', 'AverageConsumedWatts', 'MaxConsumedWatts',
                           'IntervalInMin']] AS measures
    FROM judged_responses WHERE metrics IS NOT NULL
)
SELECT collected_at AS ts, hostname AS servername,
       measures[1] AS minconsumedwatts, measures[2] AS averageconsumedwatts,
       measures[3] AS maxconsumedwatts, measures[4] AS intervalinmin
FROM measured
