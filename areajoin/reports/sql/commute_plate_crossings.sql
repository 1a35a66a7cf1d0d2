WITH near AS MATERIALIZED (
    SELECT * FROM commuters JOIN ring_sides
      ON least(home_x, work_x) <= east AND west <= greatest(home_x, work_x)
     AND least(home_y, work_y) <= north AND south <= greatest(home_y, work_y)
    WHERE kind = 'plate'
), crossed AS (
    SELECT DISTINCT mac, id FROM near
    WHERE sign(dx * (home_y - y1) - dy * (home_x - x1)) * sign(dx * (work_y - y1) - dy * (work_x - x1)) <= 0
      AND sign((work_x - home_x)::HUGEINT * (y1 - home_y) - (work_y - home_y)::HUGEINT * (x1 - home_x))
        * sign((work_x - home_x)::HUGEINT * (y2 - home_y) - (work_y - home_y)::HUGEINT * (x2 - home_x)) <= 0
), ends AS (
    SELECT DISTINCT mac, id, true AS inside FROM current_estimates JOIN ring_hits USING (x, y) WHERE kind = 'plate'
)
SELECT id AS plate_id, count(mac) AS crossing_commuters, count(mac) FILTER (inside IS NULL) AS passing_commuters
FROM ring_bounds LEFT JOIN crossed USING (id) LEFT JOIN ends USING (mac, id) WHERE kind = 'plate' GROUP BY id
