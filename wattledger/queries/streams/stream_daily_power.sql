-- uses: daily_server_power
SELECT * FROM daily_server_power
