SELECT mac, work_longitude, work_latitude, consume_cycle,
       coalesce(TRY_CAST(regexp_extract(consume_cycle, '^[+-]?[0-9]+$') AS INT), 0) AS cycle_code
FROM work_consume_cycle
