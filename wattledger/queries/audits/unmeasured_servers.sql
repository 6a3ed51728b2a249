-- uses: measured_servers
SELECT period, servername, last_measured, (period - last_measured)::INTEGER AS days_since
FROM (
    SELECT *, (SELECT max(past.period) FROM measured_servers AS past
               WHERE past.servername = listed.servername AND past.period < listed.period)
               AS last_measured
    FROM (SELECT period, servername FROM servers WHERE servername IS NOT NULL
          EXCEPT FROM measured_servers) AS listed
)
