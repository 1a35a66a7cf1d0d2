WITH quarters AS (
    SELECT cycle_name, date_trunc('quarter', deal_date)::DATE AS quarter_start, count(*) AS deals,
           median(amount::DOUBLE / floor_area::DOUBLE) AS median_price
    FROM deal_info JOIN source_projects USING (source_project_id) JOIN nearest_cycle USING (x, y)
    WHERE deal_date IS NOT NULL AND amount > 0 AND floor_area > 0 GROUP BY ALL
)
SELECT q.*, q.median_price / earlier.median_price AS price_ratio
FROM quarters q LEFT JOIN quarters earlier
  ON earlier.cycle_name = q.cycle_name AND earlier.quarter_start + INTERVAL 3 MONTH = q.quarter_start
