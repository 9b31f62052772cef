WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY batch_name) AS size
    FROM (
        FROM patients QUALIFY row_number() OVER (PARTITION BY id, batch_name ORDER BY load_date DESC) = 1
    )
)
SELECT a.batch_name AS batch_a, b.batch_name AS batch_b, count(*) AS shared_patients,
    count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard,
    count(*) FILTER (lower(a.gender) != lower(b.gender)) AS gender_conflicts,
    count(*) FILTER (a.birth_date != b.birth_date) AS birth_date_conflicts
FROM records AS a JOIN records AS b USING (id)
WHERE a.batch_name < b.batch_name GROUP BY ALL
