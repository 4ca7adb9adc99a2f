"""Schemas and keys of the input tables."""

BUSINESS_USER_KEY = ["business_id", "user_id"]

SCHEMAS = {
    "businesses": (
        "business_id string, name string, city string, state string, full_address string, latitude string, "
        "longitude string, stars decimal(3,1), review_count int, categories string"
    ),
    "reviews": (
        "review_id bigint, business_id string, user_id string, stars decimal(3,1), text string, "
        "review_date timestamp_ntz"
    ),
    "tips": "tip_id bigint, business_id string, user_id string, text string, likes int, tip_date timestamp_ntz",
    "checkins": "business_id string, checkin_info string",
    "reviewers": (
        "user_id string, name string, review_count int, average_stars decimal(3,2), "
        "member_since timestamp_ntz, fans int"
    ),
    "dump_lines": "line_id bigint, file_name string, line string",
    "posts": "post_id bigint, user_id string, posted_at timestamp_ntz, line string",
    "visit_requests": "request_id bigint, user_id string, city string, weekday int, requested_at timestamp_ntz",
    "stop_words": "word string",
}

# Primary keys of the tables that can be stored as keyed tables.
KEYS = {
    "businesses": ["business_id"],
    "reviews": BUSINESS_USER_KEY,
    "tips": BUSINESS_USER_KEY,
    "checkins": ["business_id"],
    "reviewers": ["user_id"],
    "stop_words": ["word"],
}

# ID column of each append-only table. IDs increase in arrival order; rows with the same ID are duplicates.
WRITE_ID_COLUMNS = {
    "reviews": "review_id",
    "tips": "tip_id",
    "posts": "post_id",
    "visit_requests": "request_id",
}

# Columns that define arrival order in a keyed table. Deduplication keeps the latest row per key.
ARRIVAL_ORDER = ["delivery", "line_id"]
