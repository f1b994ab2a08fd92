SELECT provider, listing_id, city, outcome, if(outcome = 'broken', marks, NULL) AS null_marks
FROM processing_audit
WHERE outcome IS NOT NULL
