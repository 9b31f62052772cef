SELECT *, min(load_date) OVER (PARTITION BY person_id) AS first_load_date
FROM loaded_persons
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY load_date DESC, batch_name DESC) = 1
