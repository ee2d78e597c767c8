"""From the tick topic, or the folder that a scorer has written, to the finished dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..session import fresh_dir, materialize, use_utc
from ..sources import tables
from .streams import read_scored, run_topic

# The views whose figures ``figures_of`` lists, by their names there.
LISTED = {"kpis": "kpis", "watchlists": "watchlist_board", "statistics": "symbol_stats", "alerts": "alert_feed"}


def scorer_reports(spark: SparkSession, root: str, picks: DataFrame, out_dir: str,
                   minutes: float = 3) -> dict[str, DataFrame]:
    """Derive every report from the result folder of a scorer and write each as a table below ``out_dir``.

    ``root`` is the folder given to ``start_scorer``; ``picks`` holds the
    viewers' watchlists. Statistics are not rounded. The lines of a stream
    have no lasting file order, so rows of one time are ordered by price and
    z-score.
    """
    lines = read_scored(spark, root).withColumns({
        "ts": F.col("timestamp"), "is_anomaly": F.col("is_anomaly") == "true",
        # The reports order rows of one time by these two columns.
        "file_id": F.col("price"), "line_no": F.col("z_score")})
    loaded = reports.with_minutes(materialize(lines.where("ts is not null")))
    written = {}
    for name, view in reports.refresh_views(loaded, picks, minutes, rounded=False).items():
        view = view.drop("file_id", "line_no")
        view.write.parquet(f"{out_dir}/{name}")
        written[name] = spark.read.schema(view.schema).parquet(f"{out_dir}/{name}")
    return written


def figures_of(views: dict[str, DataFrame]) -> DataFrame:
    """All figures of the main views in one table: a row per view, row of the view, and numeric column."""
    parts = []
    for name, source in LISTED.items():
        view = views[source]
        figures = [c for c, kind in view.dtypes if kind in ("double", "bigint") and c != "viewer_id"]
        place = next((F.col(c) for c in ("position", "rank") if c in view.columns), F.lit(1))

        def own(column: str, kind: str):
            return (F.col(column) if column in view.columns else F.lit(None)).cast(kind).alias(column)

        values = F.explode(F.array(*(F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value"))
                                     for c in figures)))
        parts.append(view.select(F.lit(name).alias("view"), own("viewer_id", "bigint"),
                                 place.cast("int").alias("position"), own("symbol", "string"), own("ts", "timestamp"),
                                 values.alias("_row")).select("view", "viewer_id", "position", "symbol", "ts", "_row.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def topic_dashboard(spark: SparkSession, data_dir: str, root: str | None = None, minutes: float = 3) -> DataFrame:
    """Score the tick topic live, then derive every report from the scorer's own result folder.

    Scored ticks, rejected records and reports are below ``root``, by default a
    new folder. A folder that holds an earlier run is continued.
    """
    use_utc(spark)
    root = root or fresh_dir(spark, "topic-dashboard")
    run_topic(spark, tables.topic_records(spark, data_dir), root)
    out_dir = fresh_dir(spark, "dashboard")
    return figures_of(scorer_reports(spark, root, tables.watch_picks(spark, data_dir), out_dir, minutes))
