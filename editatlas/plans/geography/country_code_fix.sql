-- The countries' codes, with those that the map lacks filled in.
SELECT gid, name,
    CASE name WHEN 'France' THEN 'FR' WHEN 'Norway' THEN 'NO' ELSE iso_a2 END AS iso_a2,
    CASE name WHEN 'France' THEN 'FRA' WHEN 'Norway' THEN 'NOR' ELSE iso_a3 END AS iso_a3
FROM countries
