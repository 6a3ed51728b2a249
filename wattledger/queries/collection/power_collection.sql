-- uses: polled_readings, poll_target_refresh
SELECT regexp_replace(strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f'), '(\.000)?000$', '')
           || 'Z' AS ts,
       servername,
       minconsumedwatts::HUGEINT::VARCHAR AS minconsumedwatts,
       averageconsumedwatts::HUGEINT::VARCHAR AS averageconsumedwatts,
       maxconsumedwatts::HUGEINT::VARCHAR AS maxconsumedwatts,
       intervalinmin::HUGEINT::VARCHAR AS intervalinmin
FROM polled_readings
SEMI JOIN poll_target_refresh
       ON hostname = servername AND period = CAST(timezone('UTC', ts) AS DATE)
