SELECT mac, cycle_rank::INT AS cycle_rank, cycle_name, center_distance::DOUBLE AS center_distance, in_circle
FROM current_estimates JOIN nearest_cycles USING (x, y) WHERE place = 'home'
