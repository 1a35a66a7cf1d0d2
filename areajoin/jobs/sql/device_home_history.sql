WITH daily AS (
    SELECT * FROM estimates WHERE place = 'home' AND mac IS NOT NULL AND update_date IS NOT NULL AND x IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mac, update_date ORDER BY x, y) = 1
), moves AS (
    SELECT * FROM daily QUALIFY plate IS DISTINCT FROM (lag(plate) OVER (PARTITION BY mac ORDER BY update_date))
)
SELECT mac, update_date AS valid_from, lead(update_date) OVER device AS valid_to, plate AS plate_id,
       lag(plate) OVER device AS previous_plate_id
FROM moves WINDOW device AS (PARTITION BY mac ORDER BY update_date)
