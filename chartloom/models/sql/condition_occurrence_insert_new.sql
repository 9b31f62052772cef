SELECT * EXCLUDE (load_date), if(load_date < DATE '2025-04-01', 1, 2) AS run_no
FROM loaded_occurrences
QUALIFY run_no = min(run_no) OVER (PARTITION BY condition_occurrence_id)
