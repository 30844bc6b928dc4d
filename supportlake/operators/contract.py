"""Ticket contract: cleaning the export, encoding messages, validating them.

Every function maps DataFrames to DataFrames, so the same code serves a batch
table and a streaming micro-batch.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions import messages as M
from supportlake.functions.text import WS
from supportlake.schemas import TICKET_FIELDS

# A castable id: optional minus, decimal digits, optionally a point followed
# only by zeros; white space around it is ignored.
_ID_PATTERN = r"^" + WS + r"*(-?[0-9]+)(?:\.0*)?" + WS + r"*$"


def cast_ticket_id(raw: Column) -> Column:
    """The signed 64-bit id a raw export value stands for, else null."""
    digits = F.regexp_extract(raw, _ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def project_tickets(df: DataFrame) -> DataFrame:
    return df.select(*TICKET_FIELDS)


def drop_incomplete(df: DataFrame, cols=TICKET_FIELDS) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols))


def is_publishable() -> Column:
    """Whether an export row has all ticket columns and an id that casts."""
    castable = cast_ticket_id(F.col("tweet_id")).isNotNull()
    return reduce(and_, (F.col(c).isNotNull() for c in TICKET_FIELDS), castable)


def split_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned tickets and the quarantined rows whose id does not cast.

    Rows with a null ticket column are dropped first; the other columns of
    the export play no part. Strings are kept exactly as exported.
    """
    complete = drop_incomplete(project_tickets(export)).withColumn(
        "_id", cast_ticket_id(F.col("tweet_id"))
    )
    tickets = complete.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("tweet_id"), "author_id", "text", "created_at"
    )
    quarantine = complete.where(F.col("_id").isNull()).select(
        F.col("tweet_id").alias("raw_tweet_id"), "author_id", "text", "created_at"
    )
    return tickets, quarantine


def clean_export(export: DataFrame) -> DataFrame:
    return split_export(export)[0]


def encode_messages(tickets: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per ticket, holding exactly its four fields."""
    return tickets.select(
        "tweet_id",
        F.to_json(F.struct(*TICKET_FIELDS)).cast("binary").alias("value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    text = M.decode_utf8(F.col("value"))
    return messages.select(
        "partition",
        "offset",
        text.alias("text"),
        M.json_kind(M.parse(text)).alias("json_kind"),
    )


def check_messages(messages: DataFrame) -> DataFrame:
    """Add the contract outcome to every message.

    Adds ``valid``, ``reason`` (the first failing rule, null when valid),
    ``errors`` (every failing rule) and the four decoded ticket fields.
    """
    parsed = messages.withColumn("_v", M.parse(M.decode_utf8(F.col("value"))))
    v = F.col("_v")
    typed = parsed.select(
        "*",
        F.schema_of_variant(v).startswith("OBJECT").alias("_obj"),
        *[M.field_type(v, name).alias(f"_t_{name}") for name, _ in M.TICKET_JSON_TYPES],
    )
    checks = [
        F.when(v.isNull(), F.lit("malformed")),
        F.when(v.isNotNull() & ~F.col("_obj"), F.lit("not_object")),
    ]
    for name, json_type in M.TICKET_JSON_TYPES:
        t = F.col(f"_t_{name}")
        checks.append(
            F.when(
                F.col("_obj"),
                F.when(t.isNull(), F.lit(f"missing:{name}"))
                .when(t == "VOID", F.lit(f"null:{name}"))
                .when(t != json_type, F.lit(f"wrong_type:{name}")),
            )
        )
    errors = F.array_compact(F.array(*checks))
    out = typed.withColumn("errors", errors)
    outcome = F.struct(
        *[F.col(c) for c in messages.columns],
        (F.size("errors") == 0).alias("valid"),
        F.get(F.col("errors"), 0).alias("reason"),
        F.col("errors"),
        *[
            F.when(F.size("errors") == 0, M.field_value(v, name, json_type)).alias(name)
            for name, json_type in M.TICKET_JSON_TYPES
        ],
    )
    # A one-row generator is a barrier for predicate push-down: a later filter
    # on `valid` is applied to these rows instead of being rewritten into the
    # scan with the JSON parse copied into it once per field.
    return out.select(F.inline(F.array(outcome)))


def enforce_contract(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """The messages that are valid tickets, decoded; replays stay separate rows."""
    return check_messages(messages).where("valid").select(*keep, *TICKET_FIELDS)


def route_rejects(messages: DataFrame) -> DataFrame:
    """Every message that fails the contract, with its bytes and reasons."""
    return check_messages(messages).where(~F.col("valid")).select(
        "partition", "offset", "value", "errors"
    )


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    return (
        check_messages(messages)
        .where(~F.col("valid"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def latest_per_key(
    df: DataFrame, key: str, order_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols``, compared in order.

    ``max`` over a struct is an ordinary aggregate, so Spark combines it on
    the map side; a key holding a large share of the rows never has to fit in
    one task, as it would under a window.
    """
    best = F.max(F.struct(*order_cols, *value_cols)).alias("_best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in value_cols + order_cols]
    )


def latest_tickets(valid_messages: DataFrame) -> DataFrame:
    """The latest version of each ticket by broker time, then partition, offset."""
    return latest_per_key(
        valid_messages,
        "tweet_id",
        ["timestamp", "partition", "offset"],
        ["author_id", "text", "created_at"],
    ).select("tweet_id", "author_id", "text", "created_at", "partition", "offset", "timestamp")
