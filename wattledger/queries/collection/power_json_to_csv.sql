WITH elements AS (
    SELECT unnest(json_extract(if(json_valid(body), body, NULL), '$[*]')) AS element
    FROM landed_files WHERE kind = 'power_json'
)
SELECT nullif(element ->> '$.ts', '') AS ts,
       nullif(element ->> '$.ServerName', '') AS servername,
       nullif(element ->> '$.MinConsumedWatts', '') AS minconsumedwatts,
       nullif(element ->> '$.AverageConsumedWatts', '') AS averageconsumedwatts,
       nullif(element ->> '$.MaxConsumedWatts', '') AS maxconsumedwatts,
       nullif(element ->> '$.IntervalInMin', '') AS intervalinmin
FROM elements WHERE json_type(element) = 'OBJECT'
