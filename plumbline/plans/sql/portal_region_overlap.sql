SELECT
    listing_id, count(*) AS regions,
    array_to_string(list_sort(list(region_type || ':' || region_key)), ',') AS region_list,
    count(DISTINCT address) AS addresses
FROM sampled_rows
GROUP BY listing_id
HAVING count(*) > 1
