"""Mended ticks against hand-read payloads, and repairs that leave nothing to repair."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ticklens.operators import decode, delivery, mending
from ticklens.plans import repairs
from ticklens.session import fresh_dir
from ticklens.sources import result_store, tables
from tests.builders import raw_records
from tests.conftest import data_root

# Made-up payloads: (symbol, price, timestamp) as JSON text, and the mended price and epoch seconds, if any.
CASES = [
    ('"A"', '"12.5"', "1700000000.25", 12.5, 1700000000.25),
    ('"A"', '" -1.5e2\\n"', '" 1700000000.000001 "', -150.0, 1700000000.000001),
    ('" b "', "3", '"2023-11-14T23:13:20.1234569+01:00"', 3.0, 1700000000.123456),
    ('"A"', "3", '"2023-11-14T22:13:20Z"', 3.0, 1700000000),
    ('"A"', "3", '"1.7e9"', 3.0, 1700000000),
    ('"A"', "3", '"2023-11-14T22:13:20"', None, None),
    ('"A"', "3", '"2023-02-30T22:13:20Z"', None, None),
    ('"A"', "3", '"2023-11-14 22:13:20Z"', None, None),
    ('"A"', '"1,5"', "1700000000", None, None),
    ('"A"', '".5"', "1700000000", None, None),
    ('"A"', '"05"', "1700000000", None, None),
    ('"A"', '"1e999"', "1700000000", None, None),
    ('"A"', '"NaN"', "1700000000", None, None),
    ('"A"', "NaN", "1700000000", None, None),
    ('"A"', "null", "1700000000", None, None),
    ('"A"', '""', "1700000000", None, None),
    ('"A"', "true", "1700000000", None, None),
    ("7", '"1.5"', "1700000000", None, None),
    ('"A"', "1.5", "1700000000", None, None),  # a valid tick
]


def test_only_clear_records_are_mended(spark):
    payloads = [f'{{"symbol": {s}, "price": {p}, "timestamp": {t}}}' for s, p, t, *_ in CASES]
    payloads += ["no json", None, '[{"symbol": "A", "price": "1", "timestamp": 1}]',
                 '{"symbol": "A", "price": "1", "timestamp": 1} junk', '{"price": "1", "timestamp": 1}']
    records = raw_records(spark, payloads)
    found = {r.msg_offset: r for r in mending.mended_ticks(records.union(records)).collect()}
    expected = {k: (s.strip('"'), price, round(at * 1e6)) for k, (s, _, _, price, at) in enumerate(CASES)
                if price is not None}
    micros = {k: round(r.event_ts.replace(tzinfo=timezone.utc).timestamp() * 1e6) for k, r in found.items()}
    assert {k: (r.symbol, r.price, micros[k]) for k, r in found.items()} == expected

    again = spark.createDataFrame([(k, 0, None, r.payload, datetime(2024, 1, 1)) for k, r in found.items()],
                                  records.schema)
    read = {r.msg_offset: (r.symbol, r.price, r.event_ts) for r in decode.decode_ticks(again).collect()}
    assert read == {k: (r.symbol, r.price, r.event_ts) for k, r in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mended_ticks_are_published_once(spark, folder):
    data_dir, root = os.path.join(data_root(), folder), fresh_dir(spark, "recovery-test")
    first = repairs.recover_rejected_ticks(spark, data_dir, root)
    keys = {(r.kafka_partition, r.msg_offset) for r in first.collect()}
    assert repairs.recover_rejected_ticks(spark, data_dir, root).count() == len(keys) == first.count() > 0


def test_applied_repairs_leave_nothing_to_repair(spark):
    data_dir, root = os.path.join(data_root(), "sf0.001"), fresh_dir(spark, "repair-test")
    found = repairs.repair_result_store(spark, data_dir, root)
    added, removed = (found.where(F.col("action") == action) for action in ("add", "remove"))
    lines = result_store.read_store(spark, f"{root}/missing")
    assert lines.count() == added.count() > 0 and removed.count() > 0
    assert lines.select("symbol", "price", "z_score").exceptAll(added.select("symbol", "price", "z_score")).isEmpty()

    writes = tables.tick_writes(spark, data_dir)
    new = lines.select(*decode.RECORD_KEY, F.lit(-1).cast("long").alias("file_no"),
                       F.current_timestamp().alias("written_at"), F.lit(True).alias("committed"))
    mended = writes.join(removed, [*decode.RECORD_KEY, "file_no"], "left_anti").unionByName(new)
    ticks = decode.scorable(decode.decode_ticks(tables.topic_records(spark, data_dir)))
    assert delivery.store_repairs(ticks.select(*decode.RECORD_KEY, "symbol"), mended).isEmpty()
