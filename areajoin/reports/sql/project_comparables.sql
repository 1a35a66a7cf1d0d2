WITH sellers AS (
    SELECT p.id, x, y, date_trunc('quarter', deal_date)::DATE AS quarter_start,
           sum(amount)::DOUBLE / sum(floor_area)::DOUBLE AS price
    FROM deal_info JOIN source_projects p USING (source_project_id)
    WHERE deal_date IS NOT NULL AND amount > 0 AND floor_area > 0 AND (x <> 0 OR y <> 0) GROUP BY ALL
), pairs AS (
    SELECT a.id AS project_id, quarter_start, b.id AS comparable_id, a.price, b.price AS comparable_price,
           (a.x - b.x)::HUGEINT * (a.x - b.x) + (a.y - b.y)::HUGEINT * (a.y - b.y) AS square
    FROM sellers a JOIN sellers b USING (quarter_start) WHERE a.id <> b.id
)
SELECT project_id, quarter_start,
       row_number() OVER (PARTITION BY project_id, quarter_start ORDER BY square, comparable_id)::INT
           AS comparable_rank,
       comparable_id, sqrt(square) / 1e12 AS distance, price, comparable_price
FROM pairs QUALIFY comparable_rank <= 5
