"""File sources: price CSV positions, result-store folders, recent-file selection."""

import os
import time
from datetime import datetime, timezone

import pytest

from ticklens.sources import result_store
from ticklens.sources.price_file import read_price_csv
from ticklens.sources.topic import kafka_sink_options, kafka_source_options

HEADER = "kafka_partition,msg_offset,symbol,price,timestamp,average_price,std_dev,z_score,is_anomaly\n"


def test_price_csv_positions_across_splits(spark, tmp_path):
    # Prices made up for the test; line 5 is deliberately unparsable.
    lines = ["date,symbol,price"] + [f"2025-01-02,S{i % 7},{i}.5" for i in range(3000)]
    lines[5] = "2025-01-02,NA,oops"
    path = tmp_path / "prices.csv"
    path.write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_price_csv(spark, str(path))
        rows = {r["row_seq"]: (r["symbol"], r["price"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(rows) == list(range(3000))
    assert rows[0] == ("S0", 0.5) and rows[2999] == (f"S{2999 % 7}", 2999.5)
    assert rows[4] == ("NA", None)


def test_store_folder_skips_empty_and_header_only_files(spark, tmp_path):
    folder = tmp_path / "raw_ticks"
    folder.mkdir()
    (folder / "part-00000-a.csv").write_text(
        HEADER + "0,1,AAA,10.0,2024-01-01T00:00:00.000000Z,10.0,0.0,0.0,false\n")
    (folder / "part-00001-b.csv").write_text("")
    (folder / "part-00002-c.csv").write_text(HEADER)
    (folder / ".part-00000-a.csv.crc").write_text("x")
    rows = result_store.read_store(spark, str(folder)).collect()
    assert [(r["symbol"], r["price"]) for r in rows] == [("AAA", 10.0)]
    empty = tmp_path / "empty"
    empty.mkdir()
    assert result_store.read_recent_store(spark, str(empty), datetime.now(timezone.utc)).count() == 0


def test_store_files_may_have_further_columns(spark, tmp_path):
    wide = [f"extra{k}" for k in range(40)]
    (tmp_path / "a.csv").write_text("symbol,price,volume\nAAA,1.5,7\nprice,2.5,8\n")
    (tmp_path / "b.csv").write_text(",".join([*wide, "price", "symbol"]) + "\n" + "x," * 40 + "3.5,BBB\n")
    rows = result_store.read_store(spark, str(tmp_path)).collect()
    assert sorted((r.symbol, r.price) for r in rows) == [("AAA", 1.5), ("BBB", 3.5), ("price", 2.5)]
    (tmp_path / "c.csv").write_text("CCC,4.5\n")
    with pytest.raises(Exception, match="No header with known columns in .*c.csv"):
        result_store.read_store(spark, str(tmp_path)).collect()


def test_recent_store_files_age_and_cap(spark, tmp_path):
    folder = tmp_path / "store"
    folder.mkdir()
    now = time.time()
    for i, age in enumerate([1799, 1800, 10, 20]):
        f = folder / f"part-{i:05d}.csv"
        f.write_text(HEADER)
        os.utime(f, (now - age, now - age))
    now_dt = datetime.fromtimestamp(now, timezone.utc)
    picked = result_store.recent_store_files(spark, str(folder), now_dt).collect()
    names = sorted(os.path.basename(r["file_path"]) for r in picked)
    assert names == ["part-00000.csv", "part-00002.csv", "part-00003.csv"]
    capped = result_store.recent_store_files(spark, str(folder), now_dt, max_files=2).collect()
    assert sorted(os.path.basename(r["file_path"]) for r in capped) == ["part-00002.csv",
                                                                       "part-00003.csv"]


def test_union_and_default_z(spark):
    old = spark.createDataFrame([("A", 1.0)], "symbol string, price double")
    new = spark.createDataFrame([("B", 2.0, 1.5)], "symbol string, price double, z_score double")
    both = result_store.union_results(new, old)
    assert sorted((r["symbol"], r["z_score"]) for r in both.collect()) == [("A", None), ("B", 1.5)]
    assert result_store.default_z_score(old).first()["z_score"] == 0.0


def test_kafka_options():
    src = kafka_source_options("h:9092", "ticks", group_id="scorer")
    assert src == {"kafka.bootstrap.servers": "h:9092", "subscribe": "ticks",
                   "startingOffsets": "earliest", "failOnDataLoss": "false",
                   "kafka.group.id": "scorer"}
    assert kafka_sink_options("h:9092", "ticks") == {"kafka.bootstrap.servers": "h:9092",
                                                     "topic": "ticks"}
