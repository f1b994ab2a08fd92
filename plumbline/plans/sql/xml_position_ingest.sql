SELECT
    file_path, record_no, provider, feed_class, living_area, lot_size, address, price, city,
    listing_id, declared_photos AS photo_count, state, status, house_type, modified_at, zip_code,
    agent_key
FROM listing_records
WHERE file_format = 'xml'
