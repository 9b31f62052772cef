WITH starts AS (SELECT DISTINCT person_id, code, start_date FROM dated_conditions),
cases AS (
    SELECT code, person_id, a.start_date AS index_date, b.start_date AS confirmed_on
    FROM starts AS a JOIN starts AS b USING (person_id, code)
    WHERE b.start_date - a.start_date BETWEEN 30 AND 365
    QUALIFY row_number() OVER (PARTITION BY person_id, code ORDER BY index_date, confirmed_on) = 1
)
SELECT *, (
    SELECT count(DISTINCT code) FROM starts
    WHERE person_id = cases.person_id AND code != cases.code
        AND index_date - start_date BETWEEN 1 AND 365
) AS prior_codes
FROM cases
