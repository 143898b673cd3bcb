"""Schema drift detection: profile the fields and types producers send, including those the fixed schema drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    create_map,
    is_variant_null,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    variant_get,
    when,
)

from tillhouse.functions.messages import (
    JSON_WHITESPACE,
    decode_events,
    single_json_text,
    payload_text,
)
from tillhouse.schema import EVENT_FIELDS

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Starting at the end of the previous match, consume complete strings and other text up to an unquoted NaN or Infinity.
_UP_TO_NON_FINITE = rf'\G(?<before>(?:[^"NI]++|{_STRING})*+)(?:NaN|Infinity)'

# Maps Spark variant type prefixes to JSON types. All other types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def field_usage(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per top-level field and JSON type, flagging declared fields."""
    documents = messages.select(
        "appended_at", _try_parse_json(single_json_text()).alias("document")
    )
    fields = documents.lateralJoin(
        messages.sparkSession.tvf.variant_explode(col("document").outer())
    )
    return (
        fields.where(col("key").isNotNull())
        .groupBy(
            col("key").alias("field_name"), _json_type(col("value")).alias("json_type")
        )
        .agg(*_occurrence_aggregates())
        .withColumn("declared", col("field_name").isin(*EVENT_FIELDS))
    )


def missing_id_reasons(messages: DataFrame) -> DataFrame:
    """Group messages without an event id by `reason`, with counts and first/last seen times."""
    payload, text = col("payload"), payload_text()
    reason = (
        when(payload.isNull() | (length(payload) == 0), "empty")
        .when(text.isNull(), "not_utf8")
        .when(~btrim(text, lit(JSON_WHITESPACE)).startswith("{"), "not_an_object")
        .when(_try_parse_json(single_json_text()).isNull(), "broken_object")
        .when(
            is_variant_null(
                variant_get(_try_parse_json(text), "$.event_id", "variant")
            ),
            "null_id",
        )
        .otherwise("no_id_field")
    )
    null_id_df = decode_events(messages).where(col("event_id").isNull())
    return (
        null_id_df.withColumn("reason", reason)
        .groupBy("reason")
        .agg(*_occurrence_aggregates())
    )


def _occurrence_aggregates() -> list[Column]:
    appended_at = col("appended_at")
    return [
        count("*").alias("messages"),
        F.min(appended_at).alias("first_seen"),
        F.max(appended_at).alias("last_seen"),
    ]


def _try_parse_json(text: Column) -> Column:
    """Parse JSON into a variant, or null if invalid. Spark rejects unquoted NaN and Infinity, so they are read as 0."""
    maybe_non_finite = text.contains("NaN") | text.contains("Infinity")
    return try_parse_json(
        when(
            maybe_non_finite, regexp_replace(text, _UP_TO_NON_FINITE, "${before}0")
        ).otherwise(text)
    )


def _json_type(value: Column) -> Column:
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(
        *(lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    return coalesce(try_element_at(type_map, variant_type), lit("number"))
