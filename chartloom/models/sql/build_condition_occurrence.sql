SELECT * EXCLUDE (load_date) FROM loaded_occurrences
