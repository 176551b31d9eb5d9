"""Explicit schema definitions. Schemas are never inferred from data."""

ENTITIES_TYPE = "struct<hashtags: array<struct<text: string>>>"
PLACE_TYPE = "struct<bounding_box: struct<coordinates: array<array<array<double>>>>>"

#: The fields parsed from a post in the feed; all other fields are ignored.
POST_FIELDS = {
    "id": "bigint",
    "text": "string",
    "lang": "string",
    "retweeted": "boolean",
    "created_at": "string",
    "entities": ENTITIES_TYPE,
    "place": PLACE_TYPE,
}
#: The post fields, plus the ``delete`` field of the feed's deletion notices.
MESSAGE_FIELDS = {**POST_FIELDS, "delete": "struct<status: struct<id: bigint>>"}
POST_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POST_FIELDS.items()
)
STORED_POST_SCHEMA = "id bigint, text string, created_at string"
CENTROID_SCHEMA = "state string, latitude double, longitude double"
INDEX_ENTRY_SCHEMA = "tag string, id bigint, text string"
SHORT_INDEX_ENTRY_SCHEMA = (
    "tag string, slot int, entry_count bigint, id bigint, text string"
)
WORD_LIST_ENTRY_SCHEMA = (
    "word string, rank int, hashtag string, occurrences bigint, word_posts bigint"
)

#: Schemas of the input tables. Each table is a Parquet file or folder ``<name>.parquet`` in a data folder.
TABLE_SCHEMAS = {
    "posts": f"{POST_SCHEMA}, user_id bigint",
    "feed_messages": "message_no bigint, received_at timestamp_ntz, message string",
    "capture_lines": "file_name string, line_no bigint, line string",
    "stored_posts": STORED_POST_SCHEMA,
    "corpus_lines": "file_name string, line_no bigint, line string",
    "requests": "request_id bigint, terms array<string>",
    "analogies": "question_id bigint, term_a string, term_b string, term_x string",
    "word_vectors": "term string, vector array<float>",
    "city_vectors": "model_key string, term string, vector array<float>",
    "sentiment_weights": "term string, pos_weight int, neg_weight int, net_weight int",
    "state_centroids": CENTROID_SCHEMA,
    "stop_words": "word string",
}
