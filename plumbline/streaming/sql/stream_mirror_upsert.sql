SELECT provider, listing_id, listing_status, listing_price, city, mls_update_date, last_update_date
FROM latest_mirror
