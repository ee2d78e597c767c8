"""Compacting the result store in several runs, and the spellings report."""

import os

from ticklens.operators.spellings import symbol_spellings
from ticklens.plans import reports
from ticklens.session import fresh_dir
from ticklens.sources import history, result_store, tables
from tests.compare import assert_frames_match, duck, duck_frame, spark_frame
from tests.conftest import data_root


def test_history_grows_without_repeats(spark):
    data_dir = os.path.join(data_root(), "odd")
    path = fresh_dir(spark, "history-test")
    files = result_store.data_files(tables.result_files(spark, data_dir))
    lines = tables.result_rows(spark, data_dir)
    # The later files first: their copies must give way to those of earlier files.
    middle = files.selectExpr("percentile_approx(file_id, 0.5)").first()[0]
    part = history.compact(files.where(f"file_id > {middle}"), lines, path).count()
    # What a failed run left behind does not count.
    history.read_history(spark, path).drop("hour").limit(1).write.parquet(
        f"{path}/history/run=7/hour=2026-03-02 00%3A00%3A00")
    full = spark_frame(history.compact(files, lines, path))
    assert 0 < part < len(full)
    want = duck_frame(duck(data_dir), reports.RESULT_HISTORY_SQL)
    assert_frames_match(full, want, ["file_id", "line_no"])
    again = history.compact(files, lines, path)
    assert_frames_match(spark_frame(again), want, ["file_id", "line_no"])
    unparsed = spark.read.parquet(f"{path}/unparsed").count()
    assert unparsed == (result_store.rows_of(files, lines).count()
                        - reports.scan_result_store(spark, data_dir).count())


def test_spellings_share_a_ticker(spark):
    def rows(*symbols):
        return spark.createDataFrame([(s,) for s in symbols], "symbol string")

    got = symbol_spellings(quote=rows("ab", " AB", "ab", None), tick=rows("ＡＢ", "A​B", "NA"),
                           result=rows("ab", "\t", "straße"))
    assert {tuple(r) for r in got.collect()} == {
        ("ab", "AB", 2, 0, 1, 4), (" AB", "AB", 1, 0, 0, 4), ("ＡＢ", "AB", 0, 1, 0, 4),
        ("A​B", "AB", 0, 1, 0, 4), ("NA", "NA", 0, 1, 0, 1), ("\t", "", 0, 0, 1, 1),
        ("straße", "STRASSE", 0, 0, 1, 1)}
