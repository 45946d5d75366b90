-- Provider symbols of the broad universe missing from the narrow one.
WITH p AS (
    SELECT universe, CASE WHEN split_part(epic, '.', 2) = '' THEN split_part(epic, '.', 1) || '.L'
                          ELSE split_part(epic, '.', 1) || '-' || split_part(epic, '.', 2) || '.L' END AS symbol
    FROM listings)
SELECT DISTINCT symbol FROM p WHERE universe = 'broad'
EXCEPT SELECT symbol FROM p WHERE universe = 'narrow'
