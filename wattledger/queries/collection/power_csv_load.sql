WITH lines AS (
    SELECT path, unnest(regexp_split_to_array(body, '\r?\n')) AS line
    FROM landed_files WHERE kind = 'power_csv'
),
records AS (
    SELECT path, regexp_extract_all(line, '"((?:[^"]|"")*)"', 1) AS field
    FROM lines WHERE regexp_full_match(line, '"([^"]|"")*"(,"([^"]|"")*"){5}')
)
SELECT try_cast(regexp_replace(field[1], '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS ts,
       replace(field[2], '""', '"') AS servername,
       try_cast(field[3] AS DOUBLE) AS minconsumedwatts,
       try_cast(field[4] AS DOUBLE) AS averageconsumedwatts,
       try_cast(field[5] AS DOUBLE) AS maxconsumedwatts,
       try_cast(field[6] AS DOUBLE) AS intervalinmin,
       path
FROM records
WHERE regexp_full_match(field[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?Z')
  AND ts IS NOT NULL AND servername <> ''
