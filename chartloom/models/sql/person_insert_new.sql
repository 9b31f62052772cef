SELECT * EXCLUDE (batch_name, load_date), if(load_date < DATE '2025-04-01', 1, 2) AS run_no
FROM loaded_persons
QUALIFY run_no = min(run_no) OVER (PARTITION BY person_id)
