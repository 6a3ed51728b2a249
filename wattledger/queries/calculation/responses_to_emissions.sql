-- uses: collected_readings as readings, workload_emissions
SELECT * FROM workload_emissions
WHERE period IN (SELECT CAST(timezone('UTC', ts) AS DATE) FROM readings)
