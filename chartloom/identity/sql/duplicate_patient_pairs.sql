WITH named AS (
    SELECT id, birth_date, multiplebirthinteger,
        lower(nullif(trim(try_cast(name AS JSON) ->> '$[0].given[0]', ' '), '') || ' '
            || nullif(trim(try_cast(name AS JSON) ->> '$[0].family', ' '), '')) AS full_name
    FROM latest_patients
),
-- DuckDB counts edits in bytes, so each pair's letters are first given one byte each.
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, birth_date, a.full_name AS name_a, b.full_name AS name_b,
        array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS letters,
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes,
        coalesce(a.multiplebirthinteger != b.multiplebirthinteger, false) AS possible_twins
    FROM named AS a JOIN named AS b USING (birth_date) WHERE a.id < b.id
)
SELECT id_a, id_b, birth_date,
    levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))::INT
        AS name_distance,
    possible_twins
FROM pairs WHERE name_distance <= 2
