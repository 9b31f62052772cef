SELECT * EXCLUDE (batch_name, load_date) FROM loaded_persons
