-- uses: poll_target_refresh
SELECT readings.*, vendor, console_fqdn
FROM readings
JOIN poll_target_refresh ON hostname = servername AND period = CAST(timezone('UTC', ts) AS DATE)
