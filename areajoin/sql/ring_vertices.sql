-- The numbered vertices of every area that has a key and only usable coordinates.
SELECT kind, key, id, row_number()
    OVER (PARTITION BY kind, key ORDER BY sort_id NULLS FIRST, a.units, b.units) AS place,
       a.units AS x, b.units AS y, a.single AS fx, b.single AS fy
FROM raw_vertices LEFT JOIN numerals a ON lng = a.text LEFT JOIN numerals b ON lat = b.text
WHERE key IS NOT NULL
QUALIFY bool_and(a.units IS NOT NULL AND b.units IS NOT NULL) OVER (PARTITION BY kind, key)
