SELECT * EXCLUDE (release_no), release_no AS run_no
FROM released_concepts AS offered
WHERE release_no = 1 OR NOT EXISTS (FROM concept WHERE concept.concept_id = offered.concept_id)
