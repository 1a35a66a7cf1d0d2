"""Models trained on geolocated data. Training runs on Spark and is deterministic."""
