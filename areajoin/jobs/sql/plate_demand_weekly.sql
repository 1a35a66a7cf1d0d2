WITH visits AS (
    SELECT DISTINCT plate AS plate_id, date_trunc('week', create_time)::DATE AS week_start, user_mac AS mac
    FROM own_fence_sightings
    WHERE fence_id IS NOT NULL AND user_mac IS NOT NULL AND create_time IS NOT NULL AND plate <> 0
), described AS (
    SELECT v.*, week_start = min(week_start) OVER (PARTITION BY plate_id, v.mac) AS is_new,
           h.plate = plate_id AS is_local
    FROM visits v LEFT JOIN current_estimates h ON h.mac = v.mac AND place = 'home'
), sold AS (
    SELECT c.plate_id, date_trunc('week', deal_date)::DATE AS week_start, count(*) AS sales
    FROM deal_info d JOIN project_backfill_cascade c ON table_name = 'deal_info' AND c.id = d.id
    WHERE deal_date IS NOT NULL AND amount > 0 AND floor_area > 0 AND c.plate_id <> 0 GROUP BY ALL
), weeks AS (
    SELECT * FROM (SELECT DISTINCT plate_id, week_start FROM visits) FULL JOIN sold USING (plate_id, week_start)
)
SELECT w.plate_id, w.week_start,
       count(mac) FILTER (v.week_start = w.week_start) AS prospects,
       count(mac) FILTER (v.week_start = w.week_start AND is_new) AS new_prospects,
       count(mac) FILTER (v.week_start = w.week_start AND is_local) AS local_prospects,
       count(DISTINCT mac) AS recent_prospects, coalesce(sales, 0) AS deals,
       deals / nullif(recent_prospects, 0) AS deals_per_prospect
FROM weeks w LEFT JOIN described v ON v.plate_id = w.plate_id AND w.week_start - v.week_start BETWEEN 0 AND 21
GROUP BY w.plate_id, w.week_start, sales
