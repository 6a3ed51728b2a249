-- uses: active_listings
SELECT period AS import_date, hostname AS name, services FROM active_listings WHERE kind = 'Virtual'
