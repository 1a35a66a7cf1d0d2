WITH states AS (
    SELECT user_mac, case_id, create_time, count(fence_id) > 0 AS inside FROM own_fence_sightings
    WHERE user_mac IS NOT NULL AND case_id IS NOT NULL AND create_time IS NOT NULL AND x IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM states QUALIFY inside <> lag(inside, 1, false)
        OVER (PARTITION BY user_mac, case_id ORDER BY create_time)
)
SELECT user_mac, case_id, create_time AS event_time, if(inside, 'enter', 'exit') AS event_kind,
       if(inside, NULL, epoch(create_time - lag(create_time) OVER visit)) AS seconds_inside
FROM changes WINDOW visit AS (PARTITION BY user_mac, case_id ORDER BY create_time)
