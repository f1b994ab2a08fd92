SELECT
    provider, listing_id, (row_number() OVER (PARTITION BY provider ORDER BY age))::INT AS recency_rank,
    document_id, updated_at, photo_count::INT AS photo_count
FROM newest_live
QUALIFY recency_rank <= 500
