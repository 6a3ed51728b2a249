-- uses: judged_responses
SELECT collected_at, hostname AS servername, console_fqdn, url,
       if(status BETWEEN 400 AND 499, status::VARCHAR, 'XXX') AS error_code,
       error AS message,
       if(status BETWEEN 400 AND 499, nullif(body, ''), NULL) AS metadata
FROM judged_responses WHERE failed
