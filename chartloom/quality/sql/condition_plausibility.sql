FROM (
    SELECT c.id AS condition_occurrence_id,
        unnest([
            if(onsetdatetime IS NOT NULL AND onset_at IS NULL
                OR abatementdatetime IS NOT NULL AND abatement_at IS NULL
                OR recordeddate IS NOT NULL AND recorded_at IS NULL, 'unreadable_time', NULL),
            if(end_date < start_date, 'end_before_start', NULL),
            if(start_date < birth_date, 'start_before_birth', NULL),
            if(start_date > deceased_date, 'start_after_death', NULL),
            if(start_date > DATE '2025-07-01', 'start_in_future', NULL)
        ]) AS rule_name,
        person_id, c.batch_name
    FROM latest_conditions AS c LEFT JOIN latest_patients USING (person_id)
)
WHERE rule_name IS NOT NULL
