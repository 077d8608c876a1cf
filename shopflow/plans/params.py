"""Default job parameters."""

# Target page flow for conversion and funnel reports.
DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)

# Demographic segment: inclusive age bounds; empty professions/gender do not filter.
SEGMENT_MIN_AGE = 20
SEGMENT_MAX_AGE = 50

# Clicks on one ad in one day that put a user on the blacklist.
BAN_THRESHOLD = 100

# Report cut-offs.
TOP_CATEGORIES = 10
TOP_SESSIONS = 10
TOP_ADS = 3
TOP_PRODUCTS = 5
