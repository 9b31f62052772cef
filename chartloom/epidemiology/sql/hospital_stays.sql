WITH inpatient AS (
    SELECT person_id, start_date, greatest(start_date, end_date) AS end_date
    FROM (
        FROM visits WHERE file_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, entry_index) = 1
    )
    WHERE (doc ->> '$.class.code') = 'IMP' AND person_id IS NOT NULL AND start_date IS NOT NULL
),
admissions AS (
    SELECT DISTINCT person_id, start_date AS admitted_on FROM inpatient AS this
    WHERE NOT EXISTS (
        FROM inpatient
        WHERE person_id = this.person_id AND start_date < this.start_date AND end_date >= this.start_date
    )
),
stays AS (
    SELECT inpatient.person_id, admitted_on, max(end_date) AS discharged_on, count(*) AS encounters
    FROM inpatient ASOF JOIN admissions
        ON inpatient.person_id = admissions.person_id AND start_date >= admitted_on
    GROUP BY ALL
)
SELECT *, (discharged_on - admitted_on)::INT AS length_of_stay,
    (lead(admitted_on) OVER (PARTITION BY person_id ORDER BY admitted_on) - discharged_on)::INT
        AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted
FROM stays
