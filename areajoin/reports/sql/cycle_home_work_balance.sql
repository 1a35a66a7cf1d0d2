WITH presence AS (
    SELECT cycle_name, mac, bool_or(place = 'home') AS lives, bool_or(place = 'work') AS works
    FROM current_estimates JOIN nearest_cycle USING (x, y) GROUP BY ALL
)
SELECT key AS cycle_name, count(*) FILTER (lives) AS residents, count(*) FILTER (works) AS workers,
       count(*) FILTER (lives AND works) AS resident_workers, workers / nullif(residents, 0) AS workers_per_resident
FROM ring_bounds LEFT JOIN presence p ON key = p.cycle_name WHERE kind = 'cycle' GROUP BY key
