-- The latest fact rows with their hold-back reasons, in order.
SELECT
    *,
    list_filter([
        if(is_duplicated, 'duplicated', NULL),
        if(city IN (SELECT place_name FROM city_entries), NULL, 'city'),
        if(zipcode IS NULL, 'zip', NULL),
        if(delivery_status = 200, NULL, 'delivery'),
        if(listingprice >= 30000, NULL, 'price'),
        if(housetype = 'UNSUPPORTED', 'house_type', NULL),
        if(is_filter, 'filtered', NULL),
        if(house_status IN ('Active', 'Pending'), NULL, 'status')
    ], lambda reason: reason IS NOT NULL) AS hold_backs
FROM latest_facts
