-- The complete page entries of servers that are not retired.
WITH entries AS (
    SELECT path, period, subject AS search,
           unnest(json_extract(if(json_valid(body), body, NULL), '$[*]')) AS entry
    FROM landed_files WHERE kind = 'server_page'
)
SELECT path, period, search,
       entry ->> '$.hostname' AS hostname,
       if((entry ->> '$.type.name') IN ('Physical', 'Virtual'), entry ->> '$.type.name', 'unknown')
           AS kind,
       entry ->> '$.lifeCycleState.name' AS state,
       if(json_type(entry, '$.services') = 'ARRAY', entry ->> '$.services', NULL) AS services
FROM entries
WHERE json_type(entry, '$.hostname') = 'VARCHAR'
  AND json_type(entry, '$.type') = 'OBJECT'
  AND json_type(entry, '$.lifeCycleState') = 'OBJECT'
  AND state IS DISTINCT FROM 'Demised'
