-- Distinct (symbol, sector, industry) over all listings.
SELECT DISTINCT symbol, sector, industry FROM listings
