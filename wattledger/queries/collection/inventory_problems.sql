-- uses: active_listings
SELECT period, path,
       if(kind = 'device', subject, NULL) AS hostname,
       if(kind = 'device', 'unreadable_lookup', 'unreadable_page') AS problem
FROM landed_files
WHERE kind IN ('server_page', 'device')
  AND json_type(if(json_valid(body), body, NULL)) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT period, path, hostname, 'unknown_kind' FROM active_listings WHERE kind = 'unknown'
