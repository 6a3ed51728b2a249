-- uses: server_records, device_records
SELECT period, hostname, console_fqdn, vendor, model
FROM (SELECT DISTINCT period, hostname FROM server_records WHERE kind = 'Physical')
LEFT JOIN device_records USING (period, hostname)
