-- uses: host_consoles
SELECT * FROM host_consoles WHERE vendor IS NOT NULL AND console_fqdn IS NOT NULL
