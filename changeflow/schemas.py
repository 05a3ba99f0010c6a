"""Table schemas of the medallion layers and of the consumer's logs."""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

BROKER_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

FEED_FRAME = StructType([
    StructField("frame_id", LongType()),
    StructField("capture_file", StringType()),
    StructField("received_at", TimestampType()),
    StructField("block", StringType()),
])

BATCH_OFFSETS = StructType([
    StructField("batch_id", LongType()),
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("start_offset", LongType()),
    StructField("end_offset", LongType()),
    StructField("planned_at", TimestampType()),
])

BATCH_COMMITS = StructType([
    StructField("batch_id", LongType()),
    StructField("committed_at", TimestampType()),
])

BRONZE = StructType([
    StructField("kafka_key", StringType()),
    StructField("raw_json", StringType()),
    StructField("kafka_topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_timestamp", TimestampType()),
])

# The fields of a change event the parser declares, with their JSON types.  "scalar"
# means any JSON scalar, kept as its text.
DECLARED_FIELDS = [
    ("id", "scalar"), ("type", "string"), ("namespace", "bigint"), ("title", "string"),
    ("comment", "string"), ("timestamp", "bigint"), ("user", "string"), ("bot", "boolean"),
    ("minor", "boolean"), ("patrolled", "boolean"), ("length", "pair"), ("revision", "pair"),
    ("server_name", "string"), ("ingestion_timestamp", "string"),
]

SILVER_COLUMNS = [
    ("event_id", StringType()), ("change_type", StringType()), ("namespace_id", LongType()),
    ("article_title", StringType()), ("edit_summary", StringType()),
    ("event_timestamp", LongType()), ("editor_name", StringType()),
    ("is_minor_edit", BooleanType()), ("is_patrolled", BooleanType()),
    ("text_size_before", LongType()), ("text_size_after", LongType()),
    ("size_change", LongType()), ("revision_before", LongType()),
    ("revision_after", LongType()), ("ingestion_timestamp", StringType()),
    ("server_name", StringType()), ("kafka_topic", StringType()),
    ("kafka_partition", IntegerType()), ("kafka_offset", LongType()),
    ("kafka_timestamp", TimestampType()),
]
SILVER = StructType([StructField(n, t) for n, t in SILVER_COLUMNS])

GOLD_ARTICLES = StructType([
    StructField("batch_id", LongType()), StructField("article_title", StringType()),
    StructField("total_edits", LongType())])
GOLD_HOSTS = StructType([
    StructField("batch_id", LongType()), StructField("wiki_language", StringType()),
    StructField("edit_count", LongType())])
HOST_HISTORY = StructType([
    StructField("batch_id", LongType()), StructField("planned_at", TimestampType()),
    StructField("wiki_language", StringType()), StructField("edit_count", LongType())])
GOLD_MINUTES = StructType([
    StructField("batch_id", LongType()), StructField("minute", TimestampType()),
    StructField("edits_per_minute", LongType())])
GOLD_NAMESPACES = StructType([
    StructField("batch_id", LongType()), StructField("namespace_id", LongType()),
    StructField("change_type", StringType()), StructField("event_count", LongType()),
    StructField("minor_edits", LongType()), StructField("patrolled_edits", LongType()),
    StructField("total_size_delta", LongType()), StructField("total_chars_after", LongType()),
    StructField("minor_edit_count", LongType()), StructField("patrolled_edit_count", LongType()),
    StructField("namespace_label", StringType())])
