-- uses: workload_emissions
SELECT * FROM workload_emissions WHERE period = DATE '2024-04-17'
