WITH entered AS (
    SELECT *, (amount * 100)::HUGEINT AS cents, (floor_area * 100)::HUGEINT AS area,
           min(id) OVER (PARTITION BY source_project_id, plate_id, plate_name, district_id, district_name,
                                      deal_date, floor_area, amount) AS first_id
    FROM deal_info
), screened AS (
    SELECT d.id, first_id, cents, area, coalesce(p.plate, 0) AS located_plate_id,
           CASE WHEN d.id <> first_id THEN 'duplicate' WHEN cents < 0 THEN 'cancelled'
                WHEN deal_date IS NOT NULL AND cents > 0 AND area > 0 THEN NULL ELSE 'incomplete' END AS fault
    FROM entered d LEFT JOIN source_projects p USING (source_project_id)
), levels AS (
    SELECT located_plate_id, cents, area FROM screened WHERE fault IS NULL AND located_plate_id <> 0
    QUALIFY row_number() OVER (PARTITION BY located_plate_id ORDER BY cents * 1000000000000000000000000 // area)
        = (count(*) OVER (PARTITION BY located_plate_id) + 1) // 2
)
SELECT id, first_id, d.located_plate_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN d.cents * l.area > 10 * l.cents * d.area OR 10 * d.cents * l.area < l.cents * d.area
            THEN 'price_outlier' ELSE 'accepted' END AS outcome,
       l.cents::DOUBLE / l.area::DOUBLE AS plate_price
FROM screened d LEFT JOIN levels l ON l.located_plate_id = d.located_plate_id AND fault IS NULL
