SELECT * EXCLUDE (landed_at, is_real, outcome, broken_fields) FROM gated_envelopes
