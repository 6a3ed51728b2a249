-- uses: server_energy
SELECT * EXCLUDE (origin) FROM server_energy WHERE origin = 'actual'
