"""Dataset writers with restart-safe semantics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def count_path(input_path: str, out_dir: str | None = None) -> str:
    """``<out_dir or input folder>/<input name>.count.parquet`` for an input
    path like ``.../observations.parquet`` or ``.../observations``."""
    path = input_path.rstrip("/")
    folder, _, name = path.rpartition("/")
    stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
    return f"{(out_dir or folder).rstrip('/')}/{stem}.count.parquet"


def write_parquet_counted(df: DataFrame, path: str, name: str = "rows") -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written,
    measured by the write itself (no second pass over the data)."""
    seen = Observation(name)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def write_partitioned(
    df: DataFrame, path: str, columns: list[str], dynamic: bool = True, spread_by: list[str] | None = None
) -> None:
    """Write ``df`` as one Parquet dataset split into folders by ``columns``.

    Rows are range-partitioned on ``columns`` plus ``spread_by`` (a fine key
    such as a timestamp) over ``spark.sql.shuffle.partitions`` tasks: tasks get
    similar amounts of data, a busy partition value is split over several
    tasks instead of landing in one, each task writes only a few folders, and
    files come out sorted by the key (tight Parquet min/max statistics). With
    ``dynamic=True`` a rerun replaces exactly the folders it writes, so a job
    restarted after a stop leaves every row once.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(tasks, *columns, *(spread_by or []))
    writer = spread.write.mode("overwrite").partitionBy(*columns)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (Parquet, in the shared working folder) and
    read it back: cuts the lineage of an iterative job, computing ``df`` once
    (an RDD checkpoint would compute it twice), and survives lost executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """``materialize``, with the rows in as many buckets of ``key`` as shuffles have
    partitions: joins on ``key`` shuffle only the other side.

    Spark keeps buckets for tables only, so the files are a table while they are looked up.
    """
    spark = df.sparkSession
    table = f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay
    return found


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and its class of paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def move_into_place(spark: SparkSession, source: str, target: str, aside_root: str) -> None:
    """Rename ``source`` to ``target``. An existing ``target`` (left by an
    earlier, interrupted run) is first moved under ``aside_root``, so readers of
    the target never see two copies."""
    fs, Path = file_system(spark, target)
    t = Path(target)
    if fs.exists(t):
        aside = Path(f"{aside_root.rstrip('/')}/{uuid.uuid4().hex}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(t, aside):
            raise OSError(f"could not move {target} aside")
    fs.mkdirs(t.getParent())
    if not fs.rename(Path(source), t):
        raise OSError(f"could not move {source} to {target}")


def list_partition_dirs(spark: SparkSession, root: str, column: str) -> list[tuple[str, str]]:
    """(value, path) of the ``column=value`` folders directly under ``root``."""
    fs, Path = file_system(spark, root)
    out = []
    for status in fs.listStatus(Path(root)):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            out.append((name.split("=", 1)[1], status.getPath().toString()))
    return out


def write_named_archive(spark: SparkSession, df: DataFrame, root: str, stem: str) -> None:
    """Write the year/week archive tree::

        <root>/<y>/<stem>_<y>.parquet                one dataset per year
        <root>/<y>/weeks/<stem>_<y>_<w>.parquet      one per year and week, with a
                                                     ``week`` column

    Two partitioned writes (one shuffle each) into a fresh folder beside ``root``,
    which then takes its place as a whole: nothing remains of an earlier tree, which
    is moved aside. Data files keep ``adjusted_year``/``adjusted_week``: the
    folders are split on copies of those columns.
    """
    parent = root.rstrip("/").rpartition("/")[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    fs, Path = file_system(spark, staging)
    fs.mkdirs(Path(f"{staging}/tree"))
    for folder in write_periods(spark, df, df, staging):
        move_into_place(spark, f"{staging}/{folder}", f"{staging}/tree/{period_path(folder, stem)}", f"{staging}/superseded")
    move_into_place(spark, f"{staging}/tree", root.rstrip("/"), f"{parent}/_superseded")


def write_periods(spark: SparkSession, years: DataFrame, weeks: DataFrame, folder: str) -> list[str]:
    """Write a dataset for every year of ``years`` and every week of ``weeks`` under
    ``folder``; returns their paths there, ``years/_y=<y>`` and ``weeks/_y=<y>/_w=<w>``."""
    yearly = years.withColumn("_y", F.col("adjusted_year"))
    write_partitioned(yearly, f"{folder}/years", ["_y"], dynamic=False, spread_by=["template_start_unix"])
    weekly = weeks.withColumn("week", F.col("adjusted_week")).withColumns(
        {"_y": F.col("adjusted_year"), "_w": F.col("adjusted_week")}
    )
    write_partitioned(weekly, f"{folder}/weeks", ["_y", "_w"], dynamic=False, spread_by=["template_start_unix"])
    found = [f"years/_y={year}" for year, _ in list_partition_dirs(spark, f"{folder}/years", "_y")]
    for year, path in list_partition_dirs(spark, f"{folder}/weeks", "_y"):
        found += [f"weeks/_y={year}/_w={week}" for week, _ in list_partition_dirs(spark, path, "_w")]
    return found


def period_path(folder: str, stem: str) -> str:
    """Where a folder of ``write_periods`` belongs in the archive tree."""
    _, year, *week = [part.rpartition("=")[2] for part in folder.split("/")]
    return f"{year}/weeks/{stem}_{year}_{week[0]}.parquet" if week else f"{year}/{stem}_{year}.parquet"
