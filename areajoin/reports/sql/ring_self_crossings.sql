WITH proper AS MATERIALIZED (
    SELECT kind, key, edge_no,
           coalesce(lead(edge_no) OVER ring, first_value(edge_no) OVER ring) AS following
    FROM ring_sides WHERE dx <> 0 OR dy <> 0 WINDOW ring AS (PARTITION BY kind, key ORDER BY edge_no)
), meetings AS MATERIALIZED (
    SELECT kind, key, edge_no AS earlier, other_edge_no AS edge_no
    FROM side_meetings m JOIN proper USING (kind, key, edge_no)
    WHERE kind = other_kind AND key = other_key AND m.edge_no < other_edge_no AND following <> other_edge_no
)
SELECT kind AS area_kind, key AS area_key, count(*) AS clashes, min(earlier) AS first_edge,
       first(edge_no ORDER BY earlier, edge_no) AS second_edge
FROM meetings JOIN proper USING (kind, key, edge_no) WHERE following <> earlier GROUP BY ALL
