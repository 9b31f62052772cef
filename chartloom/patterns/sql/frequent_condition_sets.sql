WITH RECURSIVE held AS (
    SELECT *, (SELECT count(DISTINCT person_id) FROM person_codes) AS persons FROM person_codes
),
holders AS (
    SELECT DISTINCT person_id, persons, []::VARCHAR[] AS combination FROM held
    UNION ALL
    SELECT person_id, persons, list_append(combination, code)
    FROM holders JOIN held USING (person_id, persons)
    WHERE combination = [] OR code > combination[-1]
    QUALIFY count(*) OVER (PARTITION BY combination, code) * 100 >= greatest(500, persons)
)
SELECT array_to_string(combination, '|') AS codes, len(combination)::INT AS set_size,
    count(*) AS patients, count(*) / any_value(persons) AS support
FROM holders WHERE combination != [] GROUP BY combination
