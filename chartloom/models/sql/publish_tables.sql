WITH filled AS (
    SELECT 'stage_patients' AS model, count(*) AS n, [UNPACK(count(COLUMNS(*)))] AS per_column
    FROM stage_patients
    UNION ALL SELECT 'stage_conditions', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM stage_conditions
    UNION ALL SELECT 'build_person', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM build_person
    UNION ALL SELECT 'build_condition_occurrence', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM build_condition_occurrence
    UNION ALL SELECT 'build_concept', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM build_concept
    UNION ALL SELECT 'condition_summary', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM condition_summary
    UNION ALL SELECT 'condition_prevalence', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM condition_prevalence
    UNION ALL SELECT 'condition_by_gender', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM condition_by_gender
    UNION ALL SELECT 'patient_demographics', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM patient_demographics
    UNION ALL SELECT 'patient_age_distribution', count(*), [UNPACK(count(COLUMNS(*)))]
    FROM patient_age_distribution
)
SELECT model, n AS source_rows, n AS published_rows, len(per_column)::INT AS published_columns,
    (n * len(per_column) - list_sum(per_column))::BIGINT AS null_cells
FROM filled
