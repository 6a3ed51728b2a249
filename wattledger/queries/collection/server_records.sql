-- uses: active_listings
SELECT period, search, hostname, kind, state FROM active_listings
