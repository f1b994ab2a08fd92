SELECT *, 'mapped' AS stage FROM mapped_stage_check
UNION ALL
SELECT *, 'normalized' FROM normalized_stage_check
UNION ALL
SELECT *, 'app' FROM app_stage_check
