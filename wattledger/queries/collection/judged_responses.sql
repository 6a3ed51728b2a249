-- Each response with its power metrics, if any, and whether it failed.
WITH parsed AS (
    SELECT *, if(status BETWEEN 200 AND 299 AND json_valid(body), body, NULL) AS document
    FROM poll_responses
)
SELECT *,
       if(json_type(document, '$.PowerControl[0].PowerMetrics') = 'OBJECT',
          json_extract(document, '$.PowerControl[0].PowerMetrics'), NULL) AS metrics,
       status IS NULL OR status >= 400
           OR (status BETWEEN 200 AND 299 AND json_type(document) IS DISTINCT FROM 'OBJECT')
           AS failed
FROM parsed
