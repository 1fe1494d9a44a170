SELECT * EXCLUDE (asin) FROM first_listing_stockouts
