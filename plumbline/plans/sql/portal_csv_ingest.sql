SELECT * EXCLUDE (landed_at) FROM portal_rows
