SELECT provider, listing_id, listingaddress, real_city, zipcode, latitude, longitude
FROM latest_facts
JOIN city_entries ON place_name = city
WHERE accuracy = 'ROOFTOP' AND zipcode IS NOT NULL AND county IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND listingaddress <> '' AND listingaddress NOT LIKE '0%'
