WITH cells AS (
    SELECT cells_per_degree, floor(x * 0.000000000001 * cells_per_degree)::BIGINT AS cell_x,
           floor(y * 0.000000000001 * cells_per_degree)::BIGINT AS cell_y, user_mac, plate
    FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM sightings WHERE x IS NOT NULL)
)
SELECT cells_per_degree, cell_x, cell_y, count(*) AS sightings, count(DISTINCT user_mac) AS devices,
       coalesce(arg_min(plate, (-plate_rows, plate)) FILTER (plate <> 0), 0) AS main_plate_id
FROM (SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_x, cell_y, plate) AS plate_rows FROM cells)
GROUP BY cells_per_degree, cell_x, cell_y
