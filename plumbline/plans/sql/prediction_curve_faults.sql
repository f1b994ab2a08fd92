SELECT
    prediction_id, external_id,
    len(bad_amounts)::INT AS amount_faults, len(bad_chances)::INT AS probability_faults,
    list_min(bad_amounts || bad_chances)::INT AS first_fault
FROM judged_curves
WHERE first_fault IS NOT NULL
