"""Declared schemas shared by every job.

A ticket keeps one schema from ingest to the gold table; nothing downstream
infers types again.
"""

from pyspark.sql import types as T

TICKET_FIELDS = ("tweet_id", "author_id", "text", "created_at")

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

# The raw export as it is read: every column a raw value.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("inbound", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("in_response_to_tweet_id", T.LongType()),
    ]
)

# One message of a topic, with the broker envelope.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)

DATASET_TYPE = T.StructType(
    [T.StructField("namespace", T.StringType()), T.StructField("name", T.StringType())]
)

RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("job_namespace", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("inputs", T.ArrayType(DATASET_TYPE)),
        T.StructField("outputs", T.ArrayType(DATASET_TYPE)),
        T.StructField("producer", T.StringType()),
        T.StructField("schema_url", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("expectation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("suite_success", T.BooleanType()),
    ]
)
