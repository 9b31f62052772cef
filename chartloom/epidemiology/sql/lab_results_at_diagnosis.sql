WITH diagnoses AS (SELECT person_id, code, min(start_date) AS day FROM dated_conditions GROUP BY ALL),
taken AS (
    FROM diagnoses JOIN build_measurement USING (person_id)
    WHERE day - measurement_date BETWEEN 0 AND 30 AND value_as_number IS NOT NULL
        AND measurement_concept_id != 0 AND comparator IS NULL
        AND status IS DISTINCT FROM 'entered-in-error'
    QUALIFY row_number() OVER (
        PARTITION BY person_id, code, measurement_concept_id
        ORDER BY measurement_datetime DESC, batch_name DESC, observation_id DESC, component_no DESC) = 1
)
SELECT code, measurement_concept_id, unit_source_value, count(*) AS patients,
    median(value_as_number) AS median_value,
    count(*) FILTER (value_as_number < range_low) AS below_range,
    count(*) FILTER (value_as_number > range_high) AS above_range
FROM taken GROUP BY ALL
