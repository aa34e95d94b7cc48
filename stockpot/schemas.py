"""Explicit schemas for recipes and their stores. Schema inference is never used."""

RECIPE_SCHEMA = "id int, title string, ingredients array<string>, instructions string"
RECIPE_FIELDS = ("id", "title", "ingredients", "instructions")

# Full-text fields that make up a recipe's content.
TEXT_FIELDS = ("title", "ingredients", "instructions")

DOCUMENT_SCHEMA = (
    f"doc_key string, {RECIPE_SCHEMA}, batch_id string, indexed_at timestamp"
)

# ``published_at`` is the timestamp of the document's source message, if known.
CATALOG_SCHEMA = f"{DOCUMENT_SCHEMA}, published_at timestamp"

LANDED_MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, msg_ts_type int, "
    "msg_key binary, msg_value binary, msg_headers array<struct<key: string, value: binary>>"
)

# Uniquely identifies a message. Rows with the same key are duplicate deliveries.
MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")

CHAT_MESSAGE_SCHEMA = "event_id bigint, user_id bigint, ts timestamp, text string"

REQUEST_SCHEMA = (
    "request_id bigint, user_id bigint, requested_at timestamp, "
    "groceries string, meal_type string, prep_time string, diet string"
)
