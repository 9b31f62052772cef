SELECT person_id, count(id) AS conditions, count(DISTINCT code) AS codes,
    count(DISTINCT encounter_reference) AS encounters,
    count(start_date) FILTER (end_date IS NULL) AS open_conditions,
    min(start_date) AS first_start, max(start_date) AS last_start,
    first(code ORDER BY start_date DESC, code) FILTER (code IS NOT NULL AND start_date IS NOT NULL)
        AS latest_code
FROM (SELECT DISTINCT person_id FROM patients) LEFT JOIN latest_conditions USING (person_id)
GROUP BY person_id
