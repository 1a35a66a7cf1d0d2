WITH RECURSIVE links AS (
    SELECT a.id AS src, b.id AS dst FROM projects a JOIN projects b
      ON a.source_project_id = b.source_project_id
      OR (a.x <> 0 OR a.y <> 0) AND (b.x <> 0 OR b.y <> 0)
         AND (a.x - b.x)::HUGEINT * (a.x - b.x) + (a.y - b.y)::HUGEINT * (a.y - b.y) <= 250000000000000000
), reached(id, origin) AS (
    SELECT id, id FROM projects UNION SELECT dst, origin FROM reached JOIN links ON src = id WHERE origin < dst
)
SELECT id, group_id, count(*) OVER estate AS group_size, count(DISTINCT source_project_id) OVER estate AS source_keys
FROM projects JOIN (SELECT id, min(origin) AS group_id FROM reached GROUP BY id) USING (id)
WINDOW estate AS (PARTITION BY group_id)
