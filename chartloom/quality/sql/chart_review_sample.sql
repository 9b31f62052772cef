SELECT batch_name, id AS condition_occurrence_id,
    row_number() OVER (PARTITION BY batch_name ORDER BY sha256('review-2025:' || id))::INT AS draw_no,
    count(*) OVER (PARTITION BY batch_name) AS population,
    population / least(population, 25) AS weight
FROM (SELECT DISTINCT batch_name, id FROM raw_conditions)
QUALIFY draw_no <= 25
