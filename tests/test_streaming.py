"""Streaming jobs on small made-up shard files: watermark closing and late
rows, first arrival per frame across files and restarts, per-file grids."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from nightlog.schemas import LOG_FIELDS
from nightlog.sinks.snapshots import SnapshotTable
from nightlog.streaming import seen

UTC = dt.timezone.utc


def _record(dataset_id, start, ingested, shard, instrument="CAM", category="SCIENCE", exposure="10.0"):
    # made-up log record: only the fields the jobs read are meaningful
    row = {f: None for f in LOG_FIELDS}
    row.update(
        object="OBJECT",
        right_ascension="10:00:00.00",
        declination="+10:00:00.0",
        obs_timestamp=start.replace(" ", "T"),
        category=category,
        obs_type="OBJECT",
        instrument=instrument,
        dataset_id=dataset_id,
        template_start=start,
        exposition_time=exposure,
    )
    row["shard"] = shard
    row["ingested_at"] = ingested
    return row


def _deliver(folder, name, order, rows):
    """Write one arriving file (mtime set from ``order``)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(
        rows,
        schema=pa.schema(
            [pa.field(f, pa.string()) for f in LOG_FIELDS]
            + [pa.field("shard", pa.int64()), pa.field("ingested_at", pa.timestamp("us", tz="UTC"))]
        ),
    )
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    target = os.path.join(folder, f"{name}.parquet")
    os.rename(tmp, target)
    stamp = 1_600_000_000 + order
    os.utime(target, (stamp, stamp))


def _at(day, hour=0):
    return dt.datetime(2004, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour)


def _deliver_scripts(folder, scripts):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("script_id", pa.int64()), ("line_no", pa.int64()), ("value", pa.string())])
    for i in scripts:  # made-up dialogue
        lines = ["header", '"1" "ANN" "Hello"', f'"2" "BOB{i}" "Hello again"']
        rows = [{"script_id": i, "line_no": n, "value": line} for n, line in enumerate(lines, 1)]
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_600_000_000 + i,) * 2)


def test_a_batch_is_read_only_against_buckets_that_may_hold_its_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "MOST_SETS", 2)
    table = SnapshotTable(spark, str(tmp_path))
    for batch in range(4):  # the third and fourth merge the sets before them
        keys = spark.range(500 * batch, 500 * (batch + 1)).selectExpr("CAST(id AS string) AS key")
        now = table.latest()
        table.commit(now, *seen.SeenKeys(table, now, "key", buckets=32).remember(keys, batch))
    now = table.latest()
    known = seen.SeenKeys(table, now, "key")
    assert known.buckets == 32 and len(known.filters) <= 3
    old, new = (spark.createDataFrame([(k,) for k in some], "key string") for some in (["7", "1999"], ["2000", "x", "y"]))
    assert 1 <= len(known.buckets_to_read(old)) <= 2 and len(known.buckets_to_read(new)) <= 1
    assert sorted(r["key"] for r in known.without_seen(old.unionByName(new)).collect()) == ["2000", "x", "y"]
