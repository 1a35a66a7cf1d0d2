SELECT fence_id, sightings, devices, own_sightings FROM fence_counts WHERE fence_kind = 'circle'
