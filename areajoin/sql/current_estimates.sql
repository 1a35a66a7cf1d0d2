SELECT * FROM estimates WHERE mac IS NOT NULL AND x IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place, mac ORDER BY update_date DESC NULLS LAST, x, y) = 1
