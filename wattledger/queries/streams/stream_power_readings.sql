-- uses: polled_readings
SELECT * FROM polled_readings
