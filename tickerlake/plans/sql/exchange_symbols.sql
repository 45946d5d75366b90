-- Each distinct exchange code with its provider symbol.
SELECT epic, CASE WHEN split_part(epic, '.', 2) = '' THEN split_part(epic, '.', 1) || '.L'
                  ELSE split_part(epic, '.', 1) || '-' || split_part(epic, '.', 2) || '.L' END
             AS provider_symbol
FROM (SELECT DISTINCT epic FROM listings)
