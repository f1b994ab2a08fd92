-- Each listing's newest indexed document.
SELECT * FROM flat_documents WHERE has_key AND is_indexed
QUALIFY age = min(age) OVER (PARTITION BY provider, listing_id)
