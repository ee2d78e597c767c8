"""Mend rejected topic records whose meaning is clear, so that their ticks aren't lost.

A price or time sent as text is read as the number or time it spells. Nothing
else is guessed: a record with a missing, null or non-finite field stays
rejected, and so does one whose symbol is no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .decode import decode_records, is_number, is_text, micros_of, read_object
from .events import keep_rows
from .feed import encode_tick, is_finite

# A number as JSON writes it, and a time with its zone.
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ZONED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _spelled(field: Column) -> Column:
    """A text field without the white space around it; null for a field of another type."""
    text = F.when(is_text(field), F.try_variant_get(field, "$", "string"))
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def _price(field: Column) -> Column:
    text = _spelled(field)
    return (F.when(is_number(field), F.try_variant_get(field, "$", "double"))
            .when(text.rlike(NUMBER), text.try_cast("double")))


def _time(field: Column) -> Column:
    text = _spelled(field)
    micros = micros_of(F.when(is_number(field), F.try_variant_get(field, "$", "decimal(38,9)"))
                       .when(text.rlike(NUMBER), text.try_cast("decimal(38,9)")))
    # Digits below the microsecond are cut.
    zoned = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")
    return F.coalesce(F.timestamp_micros(micros), F.when(text.rlike(ZONED_TIME), zoned.try_cast("timestamp")))


def mended_ticks(records: DataFrame) -> DataFrame:
    """The rejected records that can be mended, each once, with their tick and a proper payload for it.

    Output: kafka_partition, msg_offset, broker_ts, reject_reason, symbol,
    price, event_ts, payload.
    """
    rejected = keep_rows(decode_records(records, keep_value=True), F.col("reject_reason").isNotNull())
    is_object, doc = read_object(F.col("value"))
    read = rejected.distinct().select(
        "kafka_partition", "msg_offset", "broker_ts", "reject_reason",
        F.when(is_object & is_text(doc["symbol"]), F.try_variant_get(doc["symbol"], "$", "string")).alias("symbol"),
        _price(doc["price"]).alias("price"), _time(doc["timestamp"]).alias("event_ts"))
    clear = F.col("symbol").isNotNull() & is_finite(F.col("price")) & F.col("event_ts").isNotNull()
    return keep_rows(read, clear).withColumn("payload", encode_tick(F.col("symbol"), F.col("price"), F.col("event_ts")))
