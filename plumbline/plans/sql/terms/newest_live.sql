-- Each listing's newest on-market document that is not the operator's own.
SELECT * FROM flat_documents WHERE has_key AND on_market AND not_own
QUALIFY age = min(age) OVER (PARTITION BY provider, listing_id)
