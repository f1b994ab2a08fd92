-- Servable and indexed listings side by side.
SELECT
    provider, listing_id, f.house_status AS warehouse_status, d.status AS serving_status,
    d.photo_count
FROM (SELECT * FROM latest_facts WHERE servable) f
FULL JOIN newest_indexed d USING (provider, listing_id)
