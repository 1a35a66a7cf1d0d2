WITH entries AS (
    SELECT 'deal_info' AS table_name, id, deal_date AS day, floor_area, amount FROM deal_info
    WHERE amount > 0 AND floor_area > 0
    UNION ALL BY NAME SELECT 'supply_info' AS table_name, id, supply_date AS day, units AS supplied FROM supply_info
    UNION ALL BY NAME SELECT 'marketable_info' AS table_name, id, stock_date AS day, units AS stock FROM marketable_info
)
SELECT plate_id, date_trunc('month', day)::DATE AS month_start, count(amount) AS deals,
       coalesce(sum(floor_area), 0)::DECIMAL(22, 2) AS sold_area,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS sold_amount,
       coalesce(sum(supplied), 0)::BIGINT AS supplied_units, coalesce(sum(stock), 0)::BIGINT AS stock_units,
       sum(amount)::DOUBLE / sum(floor_area)::DOUBLE AS unit_price, stock_units / nullif(deals, 0) AS months_of_stock
FROM entries JOIN project_backfill_cascade USING (table_name, id)
WHERE day IS NOT NULL AND plate_id <> 0 GROUP BY plate_id, month_start
