SELECT
    count(*) AS active, count(*) FILTER (has_offer_prediction) AS predicted,
    predicted / greatest(active, 1) AS coverage, coverage >= 0.7 AS passed
FROM flat_documents
WHERE disclosed AND status IN ('ACTIVE', 'CONTINGENT', 'PENDING') AND is_recent
