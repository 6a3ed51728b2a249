-- uses: location_factor_choice, market_factor_choice
SELECT period, datacenter, by_location.factor AS loc_m, by_market.factor AS mar_m
FROM location_factor_choice AS by_location
JOIN market_factor_choice AS by_market USING (period, datacenter)
