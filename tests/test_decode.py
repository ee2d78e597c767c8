"""Decoding topic payloads and setting aside the ones that cannot be scored."""

from datetime import datetime

from ticklens.operators import decode
from tests.builders import raw_records

# Payloads made up for the test, one per reject reason and some valid ones.
PAYLOADS = [
    ('{"symbol": "AAA", "price": 1.5, "timestamp": 1704067200.1234567}', None),
    ('{"symbol": "\\tBB ", "price": -2, "timestamp": 1704067201}', None),
    ('{"symbol": "\\uff21", "price": 0, "timestamp": 1704067202, "note": "x"}', None),
    ('not json', "not_json"),
    ('', "not_json"),
    ('[1, 2, 3]', "not_json"),
    ('null', "not_json"),
    ('{"symbol": "A", "price": 1.5', "not_json"),
    ("{'symbol': 'A', 'price': 1, 'timestamp': 1}", "not_json"),
    ('{"price": 1.5, "timestamp": 1}', "bad_symbol"),
    ('{"symbol": null, "price": 1.5, "timestamp": 1}', "bad_symbol"),
    ('{"symbol": 7, "price": 1.5, "timestamp": 1}', "bad_symbol"),
    ('{"symbol": "A", "timestamp": 1}', "bad_price"),
    ('{"symbol": "A", "price": null, "timestamp": 1}', "bad_price"),
    ('{"symbol": "A", "price": "1.5", "timestamp": 1}', "bad_price"),
    ('{"symbol": "A", "price": NaN, "timestamp": 1}', "bad_price"),
    ('{"symbol": "A", "price": Infinity, "timestamp": 1}', "bad_price"),
    ('{"symbol": "A", "price": 1.5}', "bad_timestamp"),
    ('{"symbol": "A", "price": 1.5, "timestamp": null}', "bad_timestamp"),
    ('{"symbol": "A", "price": 1.5, "timestamp": "2026-03-02T03:17:31"}', "bad_timestamp"),
    ('{"symbol": "A", "price": 1.5, "timestamp": NaN}', "bad_timestamp"),
    (b'\xff\xfe{"symbol"', "not_json"),
]


def test_reject_reasons(spark):
    records = raw_records(spark, [p for p, _ in PAYLOADS])
    got = {r["msg_offset"]: r for r in decode.decode_ticks(records).collect()}
    for i, (_, reason) in enumerate(PAYLOADS):
        assert got[i]["reject_reason"] == reason, (i, PAYLOADS[i])
        if reason:
            assert got[i]["symbol"] is None and got[i]["price"] is None


def test_valid_values(spark):
    records = raw_records(spark, [p for p, _ in PAYLOADS[:3]])
    got = {r["msg_offset"]: r for r in decode.decode_ticks(records).collect()}
    assert got[0]["symbol"] == "AAA" and got[0]["price"] == 1.5
    # Seconds are rounded to the nearest microsecond.
    assert got[0]["event_ts"] == datetime(2024, 1, 1, 0, 0, 0, 123457)
    assert got[1]["symbol"] == "\tBB " and got[1]["price"] == -2.0
    assert got[2]["symbol"] == "Ａ" and got[2]["price"] == 0.0


def test_copies_collapse_and_quarantine_covers_rest(spark):
    records = raw_records(spark, [p for p, _ in PAYLOADS])
    doubled = records.unionByName(records)
    decoded = decode.decode_ticks(doubled)
    assert decoded.count() == len(PAYLOADS)
    bad = decode.quarantine(doubled)
    good = decoded.where("reject_reason IS NULL")
    assert bad.count() + good.count() == len(PAYLOADS)
    assert bad.join(good, decode.RECORD_KEY).count() == 0
    texts = {r["msg_offset"]: r["payload_text"] for r in bad.collect()}
    assert texts[3] == "not json"
    assert texts[len(PAYLOADS) - 1].startswith("�")


def test_landed_copies_counted(spark):
    records = raw_records(spark, ['{"symbol": "A", "price": 1, "timestamp": 1}', "x"])
    out = decode.collapse_landed(records.unionByName(records).unionByName(records.limit(1)))
    copies = {r["msg_offset"]: r["copies"] for r in out.collect()}
    assert copies == {0: 3, 1: 2}
