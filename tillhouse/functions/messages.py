"""Message serialization and parsing. Each message is one UTF-8 JSON object containing the event fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get_json_object,
    inline_outer,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.functions.measures import is_finite
from tillhouse.schema import EVENT, EVENT_FIELDS

JSON_WHITESPACE = " \t\r\n"

_NON_FINITE = r"NaN|[+-]?Infinity|[+-]INF"


def payload_text() -> Column:
    """Return a message's `payload` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def single_json_text() -> Column:
    """Return `payload_text`, or null if its first JSON value has trailing content, which Spark's parsers ignore.

    Fast path: in nearly every message, the only closing brace is the last character. Other payloads are wrapped in an
    array with their own hash appended as a sentinel, which must then parse as the second element.
    """
    text = col("payload").cast("string")
    ends_at_first_closing_brace = octet_length(
        substring_index(text, "}", 1)
    ) + 1 == octet_length(text)
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), _replace_non_finite_numbers(text), lit(","), sentinel, lit("]")
    )
    return when(
        ends_at_first_closing_brace
        | (get_json_object(wrapped_json, "$[1]") == sentinel),
        payload_text(),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a binary JSON `payload`. Null fields are included and non-finite amounts are unquoted."""
    text = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    unquoted = regexp_replace(text, f'"amount":"({_NON_FINITE})"', '"amount":$1')
    return events.select(
        when(~is_finite(col("amount")), unquoted)
        .otherwise(text)
        .cast("binary")
        .alias("payload")
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse each message's `payload` and append the event fields as columns.

    Parsing never raises or drops a message: a missing or mistyped field is null, and a payload that is not a
    JSON object gives null in every field.
    """
    # Expanding through a generator keeps downstream filters from re-parsing the payload for each field they test.
    fields = from_json(single_json_text(), EVENT, {"allowSingleQuotes": "false"})
    parsed = messages.select("*", inline_outer(array(fields)))

    # Spark parses a quoted "NaN" as a number, so check the original JSON type of the rare non-finite amounts.
    raw_amount = try_variant_get(
        try_parse_json(_replace_non_finite_numbers(payload_text())),
        "$.amount",
        "variant",
    )
    is_string_amount = ~is_finite(col("amount")) & (
        schema_of_variant(raw_amount) == "STRING"
    )
    return parsed.withColumn(
        "amount",
        when(col("amount").isNotNull() & is_string_amount, None).otherwise(
            col("amount")
        ),
    )


def decode_events_with_repairs(messages: DataFrame) -> DataFrame:
    """Apply `decode_events` after unwrapping single-object arrays and normalizing the ASCII case of field names."""
    text = regexp_replace(
        payload_text(),
        rf"(?s)\A[{JSON_WHITESPACE}]*\[(.*)\][{JSON_WHITESPACE}]*\z",
        "$1",
    )
    for name in EVENT_FIELDS:
        name_pattern = "".join(
            rf"(?:{char}|\\u{ord(char):04x}|\\u{ord(char.upper()):04x})"
            for char in name
        )
        text = regexp_replace(
            text, f'(?i)"{name_pattern}"(?=[{JSON_WHITESPACE}]*:)', f'"{name}"'
        )
    repaired = messages.withColumns(
        {"_untouched": col("payload"), "payload": text.cast("binary")}
    )
    return (
        decode_events(repaired)
        .withColumn("payload", col("_untouched"))
        .drop("_untouched")
    )


def _replace_non_finite_numbers(text: Column) -> Column:
    """Replace non-finite numbers with 0, preserving the JSON structure, for parsers that reject them unquoted."""
    return regexp_replace(text, _NON_FINITE, "0")
