"""The archive tree under arriving shards, against trees built afresh after each."""

import pytest

from nightlog.operators import archive_tree
from nightlog.operators.log_summaries import current_records


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    """Some shards of the log, with later records that move, alter and remove exposures."""
    observations = spark.read.parquet(f"{odd_dir}/observations.parquet").where("shard < 4 AND template_start < '2001-06'")
    late = "ingested_at + INTERVAL 1 YEAR"
    columns = [c for c in observations.columns if c not in ("shard", "ingested_at", "template_start", "category")]
    moved = observations.where("shard = 0 AND hash(dataset_id) % 7 = 0").selectExpr(
        *columns, "'2003-02-03 04:05:06' AS template_start", "category", "4L AS shard", f"{late} AS ingested_at"
    )
    removed = observations.where("shard = 1").selectExpr(*columns, "template_start", "'CALIB' AS category", "5L AS shard", f"{late} AS ingested_at")
    repeated = observations.where("shard = 2").selectExpr(*columns, "template_start", "category", "6L AS shard", "ingested_at")
    return observations.unionByName(moved).unionByName(removed).unionByName(repeated).cache()


def tree_after(log, shard):
    rows = archive_tree.tree_rows(current_records(log.where(f"shard <= {shard}"))).collect()
    return {(r.dataset_id, *map(repr, r)): (r.adjusted_year, r.adjusted_week) for r in rows}


def test_each_shard_changes_only_its_weeks(spark, log, tmp_path):
    before, last_changed = {}, {}
    for shard in range(7):
        after = tree_after(log, shard)
        last_changed |= {week: shard for row, week in {**before, **after}.items() if (row in before) != (row in after)}
        before = after
    weeks = list(before.values())
    expected = {week: (weeks.count(week), last_changed[week]) for week in set(weeks)}
    assert len({changed for _, changed in expected.values()}) > 2

    def found(rows):
        return {(r.adjusted_year, r.adjusted_week): (r.frames, r.last_changed) for r in rows.collect()}

    at_once = archive_tree.update_archive_tree(spark, log, str(tmp_path / "a"))
    assert found(at_once) == expected
    one_by_one = str(tmp_path / "b")
    for shards in ([0, 1, 2], [2, 3], [4], [4, 5, 6]):
        report = archive_tree.update_archive_tree(spark, log, one_by_one, shards)
    assert found(report) == expected
    for name in ("a", "b"):
        weekly = spark.read.parquet(str(tmp_path / name / "*/weeks/*.parquet"))
        yearly = spark.read.parquet(*(str(tmp_path / name / f"{y}/science_exposures_{y}.parquet") for y in {y for y, _ in expected}))
        for rows in (weekly.drop("week"), yearly):
            assert sorted(map(repr, rows.select("dataset_id", "template_start_unix", "adjusted_week").collect())) == sorted(
                map(repr, archive_tree.tree_rows(current_records(log)).select("dataset_id", "template_start_unix", "adjusted_week").collect())
            )


def test_states_keep_only_what_the_tree_needs(spark, log):
    states = archive_tree.frame_states(log.limit(0), log)
    assert set(states.columns) == {"arrival", "ingested_at", "shard", *archive_tree.TREE_FIELDS}
    last = states.where("arrival = 6").select("dataset_id", "template_start", "category")
    current = current_records(log).select(*last.columns).join(log.where("shard = 6").select("dataset_id"), "dataset_id", "left_semi")
    assert sorted(map(repr, last.collect())) == sorted(map(repr, current.collect()))


def test_an_interrupted_update_is_completed(spark, log, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    archive_tree.update_archive_tree(spark, log, root, [0, 1, 2, 3])
    make_moves = archive_tree._make_moves
    with monkeypatch.context() as patch:
        patch.setattr(archive_tree, "_make_moves", lambda s, r, moves: make_moves(s, r, moves[: len(moves) // 2]))
        archive_tree.update_archive_tree(spark, log, root, [4, 5])
    report = archive_tree.update_archive_tree(spark, log, root, [])
    whole = archive_tree.update_archive_tree(spark, log, str(tmp_path / "whole"), list(range(6)))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, whole.collect()))
