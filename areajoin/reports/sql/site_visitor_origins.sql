WITH origins AS (
    SELECT case_id, plate AS plate_id, count(DISTINCT mac) AS visitors
    FROM visitor_map JOIN current_estimates ON mac = user_mac
    WHERE place = 'home' AND plate <> 0 AND case_id IS NOT NULL GROUP BY case_id, plate
)
SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY visitors DESC, plate_id))::INT AS origin_rank,
       plate_id, plate_name, visitors, visitors / sum(visitors) OVER (PARTITION BY case_id) AS visitor_share
FROM origins LEFT JOIN plates USING (plate_id) QUALIFY origin_rank <= 5
