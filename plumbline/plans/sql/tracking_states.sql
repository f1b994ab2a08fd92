UNPIVOT (
    SELECT
        provider, count(*) FILTER (touched) AS touched,
        count(*) FILTER (is_app_primary) AS "primary",
        count(*) FILTER (NOT is_app_primary) AS not_primary,
        count(*) FILTER (is_app_primary IS NOT TRUE) AS not_primary_or_unknown,
        count(COLUMNS('^(.*)_timestamp$')) AS "\1"
    FROM latest_tracking
    GROUP BY provider
) ON COLUMNS(* EXCLUDE (provider)) INTO NAME state VALUE listings
