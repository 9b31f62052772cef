WITH codings AS (
    SELECT id, code_coding, element ->> '$.system' AS system, element ->> '$.code' AS code
    FROM (
        SELECT id, code_coding, unnest(json_extract(try_cast(code_coding AS JSON), '$[*]')) AS element
        FROM raw_conditions
    )
    WHERE code IS NOT NULL
),
counted AS (
    SELECT a.system AS from_system, a.code AS from_code, b.system AS to_system, b.code AS to_code,
        count(DISTINCT id) AS conditions
    FROM codings AS a JOIN codings AS b USING (id, code_coding)
    WHERE a.system != b.system GROUP BY ALL
)
SELECT *, conditions / sum(conditions) OVER answers AS share,
    row_number() OVER (answers ORDER BY conditions DESC, to_code) = 1 AS is_best
FROM counted WINDOW answers AS (PARTITION BY from_system, from_code, to_system)
