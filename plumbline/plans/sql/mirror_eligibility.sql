SELECT provider, listing_id, failed_rule, eligible_v1, eligible_v2 FROM judged_mirror
