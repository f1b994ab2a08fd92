SELECT
    file_path, record_no, provider, declared_total, listing_id, status, price, living_area, address,
    modified_at, photo_count, agent_key
FROM listing_records
WHERE file_format = 'json'
