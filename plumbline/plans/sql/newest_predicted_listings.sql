SELECT external_id, document_id, created_at, price
FROM predicted_listings
ORDER BY created_at DESC, external_id
LIMIT 20000
