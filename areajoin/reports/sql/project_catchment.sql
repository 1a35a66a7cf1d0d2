WITH presence AS (
    SELECT id, mac, bool_or(place = 'home') AS lives, bool_or(place = 'work') AS works
    FROM projects p JOIN current_estimates e ON e.x BETWEEN p.x - 5000000000 AND p.x + 5000000000
    WHERE (e.x - p.x)::HUGEINT * (e.x - p.x) + (e.y - p.y)::HUGEINT * (e.y - p.y) <= 25000000000000000000 GROUP BY ALL
)
SELECT id, count(*) FILTER (lives) AS residents, count(*) FILTER (works) AS workers,
       count(*) FILTER (lives AND works) AS resident_workers
FROM projects LEFT JOIN presence USING (id) WHERE x <> 0 OR y <> 0 GROUP BY id
