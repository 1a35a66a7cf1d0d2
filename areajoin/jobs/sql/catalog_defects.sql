WITH vertices AS (
    SELECT kind, key, sort_id, a.units AS x, b.units AS y, count(*) OVER (PARTITION BY kind, key, sort_id) AS equals
    FROM raw_vertices LEFT JOIN numerals a ON lng = a.text LEFT JOIN numerals b ON lat = b.text WHERE kind <> 'fence'
), areas AS (
    SELECT kind, key, count(*) AS total_rows, count(*) FILTER (x IS NULL OR y IS NULL) AS unusable,
           count(*) FILTER (sort_id IS NULL) AS unsorted, count(sort_id) FILTER (equals > 1) AS repeated,
           count(DISTINCT (x, y)) AS positions
    FROM vertices GROUP BY kind, key
), defects AS (
    SELECT kind AS area_kind, key AS area_key,
           unnest(['null_key', 'unusable_vertex', 'null_sort_id', 'repeated_sort_id', 'too_few_vertices']) AS defect,
           unnest([total_rows, unusable, unsorted, repeated, if(unusable = 0 AND positions < 3, total_rows, 0)])
               AS bad_rows,
           total_rows, key IS NULL OR unusable > 0 AS rejected
    FROM areas
)
SELECT * FROM defects WHERE bad_rows > 0 AND (area_key IS NULL) = (defect = 'null_key')
