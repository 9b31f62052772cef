WITH spells AS (
    SELECT id, person_id, code, start_date, if(end_date >= start_date, end_date, start_date + 1) AS until
    FROM dated_conditions
),
openings AS (
    SELECT DISTINCT person_id, code, start_date AS era_start FROM spells AS later
    WHERE NOT EXISTS (
        FROM spells
        WHERE person_id = later.person_id AND code = later.code AND start_date < later.start_date
            AND until + 30 >= later.start_date
    )
)
SELECT s.person_id, s.code, era_start, max(until) AS era_end, count(DISTINCT id) AS occurrences
FROM spells AS s
ASOF JOIN openings AS o ON s.person_id = o.person_id AND s.code = o.code AND start_date >= era_start
GROUP BY ALL
