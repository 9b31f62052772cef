SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY snomed_code) AS share
FROM (
    SELECT code AS snomed_code,
        CASE try_cast(clinicalstatus_coding AS JSON) ->> '$[0].code'
            WHEN 'active' THEN 9181 WHEN 'resolved' THEN 37109701 ELSE 0 END AS status_concept_id,
        count(*) AS occurrences, count(end_date) AS with_end
    FROM conditions GROUP BY ALL
)
