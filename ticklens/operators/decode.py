"""Decode topic records into typed ticks, and set aside the ones that cannot be scored.

A record's value is UTF-8 JSON ``{"symbol": str, "price": number,
"timestamp": epoch seconds}``. The JSON is parsed once into VARIANT fields,
which keep each field's JSON type, so a price sent as a string, a symbol sent
as a number, ``NaN``/``Infinity`` and non-object payloads are told apart
without any text matching. All of it runs as built-in expressions inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import MICROS, hour_of
from .events import keep_rows

RECORD_KEY = ["kafka_partition", "msg_offset"]

# Reject reasons, in the order they are tested.
NOT_JSON = "not_json"
BAD_SYMBOL = "bad_symbol"
BAD_PRICE = "bad_price"
BAD_TIMESTAMP = "bad_timestamp"

_CORRUPT = "_corrupt_record"
_WIRE_SCHEMA = (f"tick struct<symbol: variant, price: variant, timestamp: variant>, end int, "
                f"{_CORRUPT} string")
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def read_object(value: Column) -> tuple[Column, Column]:
    """Whether a payload is one whole JSON object, and its fields as VARIANT."""
    # Parsers stop at the end of a value. With a field behind it, text after the object is an error.
    text = value.cast("string")
    whole = F.concat(F.lit('{"tick":'), text, F.lit(',"end":1}'))
    parsed = F.from_json(whole, _WIRE_SCHEMA, _JSON_OPTIONS)
    doc = parsed["tick"]
    # Further fields behind the object would pass for those of the wrapper. In a list they are
    # an error or further elements; only a text with a comma behind some object needs this test.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",1]")), "array<variant>", _JSON_OPTIONS)
    alone = F.when(text.rlike(r"\}\s*,"), F.size(listed) == 2).otherwise(F.lit(True))
    is_object = doc.isNotNull() & parsed["end"].isNotNull() & parsed[_CORRUPT].isNull() & alone
    return F.coalesce(is_object, F.lit(False)), doc


def is_text(field: Column) -> Column:
    return F.coalesce(F.schema_of_variant(field) == F.lit("STRING"), F.lit(False))


def is_number(field: Column) -> Column:
    return F.coalesce(F.schema_of_variant(field).rlike(_NUMERIC_TYPE), F.lit(False))


def micros_of(seconds: Column) -> Column:
    """Epoch seconds, as a decimal, in whole microseconds; null beyond the range of a time."""
    return F.round(seconds * F.lit(MICROS)).try_cast("long")


def parse_payload(value: Column) -> dict[str, Column]:
    """Column expressions for one payload: the decoded fields and the reject reason."""
    is_object, doc = read_object(value)
    price = F.try_variant_get(doc["price"], "$", "double")
    price_ok = is_number(doc["price"]) & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    ts_micros = micros_of(F.try_variant_get(doc["timestamp"], "$", "decimal(38,9)"))
    ts_ok = is_number(doc["timestamp"]) & ts_micros.isNotNull()

    reason = (F.when(~is_object, F.lit(NOT_JSON))
              .when(~is_text(doc["symbol"]), F.lit(BAD_SYMBOL))
              .when(~price_ok, F.lit(BAD_PRICE))
              .when(~ts_ok, F.lit(BAD_TIMESTAMP)))
    valid = reason.isNull()
    return {
        "symbol": F.when(valid, F.try_variant_get(doc["symbol"], "$", "string")),
        "price": F.when(valid, price),
        "event_ts": F.when(valid, F.timestamp_micros(ts_micros)),
        "reject_reason": reason,
    }


def payload_text(records: DataFrame) -> DataFrame:
    """Only the payload, as text (a connectivity check of the topic)."""
    return records.select(F.col("value").cast("string").alias("value"))


def decode_records(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode every landed record (copies not collapsed).

    Output: kafka_partition, msg_offset, broker_ts, symbol, price, event_ts,
    reject_reason [, value].
    """
    fields = parse_payload(F.col("value"))
    cols = [F.col("kafka_partition"), F.col("msg_offset"), F.col("broker_ts"),
            fields["symbol"].alias("symbol"), fields["price"].alias("price"),
            fields["event_ts"].alias("event_ts"), fields["reject_reason"].alias("reject_reason")]
    if keep_value:
        cols.append(F.col("value"))
    return records.select(*cols)


def decode_ticks(records: DataFrame) -> DataFrame:
    """One decoded row per distinct record (kafka_partition, msg_offset).

    Records that landed twice are exact copies, so decoding first and
    collapsing afterwards gives the same rows while the shuffle carries only
    the small decoded columns, never the raw payloads. Copies agree in every
    column, so a plain ``distinct`` (a hash aggregate, no sort) collapses them.
    """
    return decode_records(records).distinct()


def scorable(decoded: DataFrame) -> DataFrame:
    """The valid rows of a decoded table, with event time in microseconds (``t_us``).

    Works on ``decode_records`` (copies still present, for operators that
    collapse them inside their own shuffle) and on ``decode_ticks``."""
    valid = keep_rows(decoded, F.col("reject_reason").isNull())
    return valid.select("kafka_partition", "msg_offset", "broker_ts", "symbol", "price",
                        "event_ts", F.unix_micros("event_ts").alias("t_us"))


def quarantine(records: DataFrame) -> DataFrame:
    """Distinct records that cannot be scored, with the reason and the raw text.

    ``payload_text`` is the value read as UTF-8 with invalid byte sequences
    replaced by U+FFFD. Only rejected records (a small share) carry their
    payload into the shuffle that collapses landed copies.
    """
    rejected = keep_rows(decode_records(records, keep_value=True),
                         F.col("reject_reason").isNotNull())
    return with_payload_text(rejected.distinct())


def with_payload_text(rejected: DataFrame) -> DataFrame:
    """Rejected records as they are set aside: with the reason and the raw text of their ``value``."""
    return rejected.select("kafka_partition", "msg_offset", "broker_ts", "reject_reason",
                           F.make_valid_utf8(F.col("value").cast("string")).alias("payload_text"))


def collapse_landed(records: DataFrame) -> DataFrame:
    """One row per (kafka_partition, msg_offset) with the number of landed copies.

    Copies are identical in every column, so grouping by all of them counts
    the copies of each record; the count is combined map-side before the
    shuffle, in a hash aggregate.
    """
    return (records.groupBy("msg_offset", "kafka_partition", "msg_key", "value", "broker_ts")
            .agg(F.count(F.lit(1)).alias("copies")))


def reject_counts(decoded: DataFrame) -> DataFrame:
    """Rejected records per UTC hour of broker time and reason (combined map-side)."""
    rejected = decoded.where(F.col("reject_reason").isNotNull())
    return (rejected.groupBy(hour_of(F.col("broker_ts")).alias("broker_hour"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("records")))
