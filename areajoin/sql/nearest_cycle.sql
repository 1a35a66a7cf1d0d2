SELECT x, y, cycle_name FROM nearest_cycles WHERE cycle_rank = 1
