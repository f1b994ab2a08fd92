"""Business constants defining which listings the application serves, shared by all data stores."""

# The only supported state, the minimum asking price and the house type that is never shown.
STATE = "CA"
MIN_PRICE = 30_000
UNSUPPORTED_TYPE = "UNSUPPORTED"

# Feed statuses after which a listing never becomes active again.
TERMINAL_STATUSES = ("Withdrawn", "Canceled", "Closed", "Expired", "Delete")

# Listings with fewer photos than this likely have only placeholder images.
FULL_PHOTO_COUNT = 3
