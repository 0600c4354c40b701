"""The archive tree of science exposures, kept current as log shards arrive.

    <root>/<y>/<stem>_<y>.parquet               the exposures of a year
    <root>/<y>/weeks/<stem>_<y>_<w>.parquet     those of a week
    <root>/_frames/                             the current record of every frame

A frame's newer record replaces the older one in the tree, moves it to another week or
removes it. An update finds the weeks that this changes and rewrites only their datasets
and those of their years.

The new datasets are written aside first. One snapshot of the frame table then takes in
the shards and lists the moves that put the datasets into place. A later update begins
with the last one's moves, so those that a stop has left undone are made up for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlog.operators.calendar import assign_weeks
from nightlog.operators.log_summaries import current_records
from nightlog.operators.science import extract_science, to_galactic_rows
from nightlog.operators.upsert import bucket_of, stored_frames
from nightlog.sinks.files import file_system, materialize, move_into_place, period_path, write_periods
from nightlog.sinks.snapshots import SnapshotTable

PERIOD = ["adjusted_year", "adjusted_week"]
#: The fields of a record that its row in the tree is made from.
TREE_FIELDS = ["dataset_id", "category", "obs_type", "instrument", "right_ascension", "declination", "template_start", "exposition_time"]


def tree_rows(frames: DataFrame, keep: tuple[str, ...] = ("dataset_id",)) -> DataFrame:
    """The week-tagged science exposures among ``frames``, with the columns in ``keep``."""
    return assign_weeks(to_galactic_rows(extract_science(frames, keep), keep=keep))


def frame_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The current record of every incoming frame after each arrival (column ``arrival``,
    a shard; null: as it was stored), with the fields that the tree needs. The others only
    decide between records of one arrival."""
    order = ["ingested_at", "shard", *TREE_FIELDS]
    arrivals = current_records(incoming, within=["shard"]).withColumn("arrival", F.col("shard"))
    known = stored.join(incoming.select("dataset_id").distinct(), "dataset_id", "left_semi")
    so_far = Window.partitionBy("dataset_id").orderBy(F.asc_nulls_first("arrival")).rowsBetween(Window.unboundedPreceding, 0)
    both = arrivals.unionByName(known.withColumn("arrival", F.lit(None).cast("long")))
    latest = both.select("arrival", "dataset_id", F.max(F.struct(*order)).over(so_far).alias("latest"))
    return latest.select("arrival", "latest.*")


def changed_weeks(states: DataFrame, rows: DataFrame) -> dict[tuple[int, int], int]:
    """The weeks that gain, lose or alter a row, and the last arrival that did so. One
    entry for each week of the calendar at most."""
    of_frame = Window.partitionBy("dataset_id").orderBy(F.asc_nulls_first("arrival"))
    found = rows.select("dataset_id", "arrival", F.struct(*[c for c in rows.columns if c != "arrival"]).alias("row"))
    steps = (
        states.select("dataset_id", "arrival")
        .unionByName(found, allowMissingColumns=True)
        .groupBy("dataset_id", "arrival")
        .agg(F.any_value("row", ignoreNulls=True).alias("row"))
        .withColumn("before", F.lag("row").over(of_frame))
        .where(F.col("arrival").isNotNull() & ~F.col("row").eqNullSafe(F.col("before")))
    )
    weeks = steps.select("arrival", F.explode(F.array("row", "before")).alias("row")).where("row IS NOT NULL")
    last = weeks.groupBy(*[F.col(f"row.{c}").alias(c) for c in PERIOD]).agg(F.max("arrival").alias("arrival"))
    return {(r.adjusted_year, r.adjusted_week): r.arrival for r in last.collect()}


def _make_moves(spark: SparkSession, root: str, moves: list[list[str | None]]) -> None:
    """Put datasets into place, and move aside those that end. Moves already made are skipped."""
    fs, path = file_system(spark, root)
    for source, target in moves:
        if source is not None and fs.exists(path(f"{root}/{source}")):
            move_into_place(spark, f"{root}/{source}", f"{root}/{target}", f"{root}/_superseded")
        elif source is None and fs.exists(path(f"{root}/{target}")):
            move_into_place(spark, f"{root}/{target}", f"{root}/_superseded/{uuid.uuid4().hex}", f"{root}/_superseded")


def update_archive_tree(
    spark: SparkSession, log: DataFrame, root: str, shards: list[int] | None = None, stem: str = "science_exposures"
) -> DataFrame:
    """Take ``shards`` of ``log`` (default: all) into the tree at ``root``; those it holds
    are skipped. Returns one row per week in the tree: its frames, their exposure seconds
    and the last shard that changed it."""
    root = root.rstrip("/")
    table = SnapshotTable(spark, f"{root}/_frames")
    now = table.latest()
    _make_moves(spark, root, now.notes.get("moves", []))
    if shards is None:
        shards = [r[0] for r in log.select("shard").distinct().collect()]
    pending = sorted(set(shards) - set(now.notes.get("shards", [])))
    if pending:
        work = f"_update-{uuid.uuid4().hex[:12]}"
        buckets = now.notes.get("buckets") or int(spark.conf.get("spark.sql.shuffle.partitions"))
        incoming = log.where(F.col("shard").isin(pending))
        touched = [r[0] for r in incoming.select(bucket_of(buckets)).distinct().collect()]
        stored = stored_frames(table, now, log, touched)
        states = materialize(frame_states(stored, incoming), f"{root}/{work}/states")
        changed = changed_weeks(states, tree_rows(states, ("dataset_id", "arrival")))
        last_changed = now.notes.get("last_changed", {}) | {f"{y}/{w}": arrival for (y, w), arrival in changed.items()}
        moves = _write_changed(spark, root, work, stem, states, changed)
        merged = current_records(stored.unionByName(incoming)).withColumn("bucket", bucket_of(buckets))
        notes = {
            "shards": sorted({*now.notes.get("shards", []), *pending}),
            "buckets": buckets,
            "last_changed": last_changed,
            "moves": moves,
        }
        now = table.commit(now, table.write_parts(merged, "bucket"), notes)
        _make_moves(spark, root, moves)
    return _weeks(spark, root, stem, now.notes.get("last_changed", {}))


def _write_changed(
    spark: SparkSession, root: str, work: str, stem: str, states: DataFrame, changed: dict[tuple[int, int], int]
) -> list[list[str | None]]:
    """Write the new datasets of the ``changed`` weeks and their years; returns the moves
    that put them into place."""
    years = sorted({year for year, _ in changed})
    targets = [f"{y}/{stem}_{y}.parquet" for y in years] + [f"{y}/weeks/{stem}_{y}_{w}.parquet" for y, w in changed]
    fs, path = file_system(spark, root)
    final = Window.partitionBy("dataset_id").orderBy(F.desc_nulls_last("arrival"))
    last = states.withColumn("place", F.row_number().over(final)).where("place = 1")
    rows = tree_rows(last)
    there = [f"{root}/{t}" for t in targets[: len(years)] if fs.exists(path(f"{root}/{t}"))]
    if there:
        kept = spark.read.schema(rows.schema).parquet(*there).join(last.select("dataset_id"), "dataset_id", "left_anti")
        rows = kept.select(*rows.columns).unionByName(rows)
    whole_years = materialize(rows.where(F.col("adjusted_year").isin(years)), f"{root}/{work}/rows")
    weeks = whole_years.where(F.concat_ws("/", *PERIOD).isin([f"{y}/{w}" for y, w in changed]))
    folders = write_periods(spark, whole_years, weeks, f"{root}/{work}") if years else []
    written = {period_path(folder, stem): f"{work}/{folder}" for folder in folders}
    return [[written.get(t), t] for t in targets if t in written or fs.exists(path(f"{root}/{t}"))]


def _weeks(spark: SparkSession, root: str, stem: str, last_changed: dict[str, int]) -> DataFrame:
    changed = [(*map(int, week.split("/")), arrival) for week, arrival in last_changed.items()]
    arrivals = spark.createDataFrame(changed, "adjusted_year int, adjusted_week long, last_changed long")
    fs, path = file_system(spark, root)
    there = [found.getPath().toString() for found in fs.globStatus(path(f"{root}/*/weeks/{stem}_*.parquet")) or []]
    schema = "exposition_time float, adjusted_year int, adjusted_week long"
    rows = spark.read.schema(schema).parquet(*there) if there else spark.createDataFrame([], schema)
    weeks = rows.groupBy(*PERIOD).agg(F.count("*").alias("frames"), F.sum(F.col("exposition_time").cast("double")).alias("exposure_seconds"))
    return weeks.join(arrivals, PERIOD).select(*PERIOD, "frames", "exposure_seconds", "last_changed")
