SELECT
    file_path, record_no, provider, listing_id,
    (county = home_county) IS NOT TRUE AS wrong_county,
    (origin = home_origin) IS NOT TRUE AS wrong_origin,
    coalesce(price, 0) < 10000 AS bad_price,
    is_off AS off_market,
    coalesce(price, 0) >= 30000 AND address_number IS NOT NULL AS is_valid
FROM history_records
LEFT JOIN providers USING (provider)
