-- Each listing's newest document.
SELECT * FROM flat_documents WHERE has_key
QUALIFY age = min(age) OVER (PARTITION BY provider, listing_id)
