WITH changes AS (
    SELECT * FROM ring_vertices
    QUALIFY (x, y) IS DISTINCT FROM lag((x, y)) OVER (PARTITION BY kind, key ORDER BY place)
), corners AS (
    SELECT * FROM changes WINDOW ring AS (PARTITION BY kind, key ORDER BY place)
    QUALIFY lead(place) OVER ring IS NOT NULL OR (x, y) <> first_value((x, y)) OVER ring
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY kind, key ORDER BY place) AS number,
           count(*) OVER (PARTITION BY kind, key) AS total
    FROM corners
), turns AS (
    SELECT kind, key, sum(x1::HUGEINT * y2 - x2::HUGEINT * y1) < 0 AS clockwise FROM ring_sides GROUP BY ALL
)
SELECT kind AS area_kind, key AS area_key, if(clockwise AND number > 1, total + 2 - number, number)::INT AS sort_id,
       (x * 0.000000000001)::DECIMAL(17, 12) AS x, (y * 0.000000000001)::DECIMAL(17, 12) AS y
FROM numbered JOIN turns USING (kind, key) WHERE total >= 3
