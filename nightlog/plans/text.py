"""Script text jobs: word counts, field selection, dialogue loading and
speaker rankings over the raw script lines (``script_lines``) and the loaded
dialogue table (``dialogs``)."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.operators import text as ops
from nightlog.schemas import SCRIPT_DIALOG_SCHEMA
from nightlog.sinks.files import file_system, list_partition_dirs, materialize
from nightlog.sources.catalog import append, create_table, ensure_database, table_names
from nightlog.sources.files import read_lines
from nightlog.sources.tables import read_table, run_folder, work_root

DIALOGUE_COMMENT = "Dialogue of the film scripts: line number, speaker and line of dialogue"
#: Folders of a search index.
INDEX_PARTS = 64


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "script_lines")


def write_counts_text(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines, ascending by word within each file. The
    counts are already hash-partitioned by word, so the per-file sort is local.
    Fails if ``path`` exists."""
    ops.counts_as_lines(counts.sortWithinPartitions("word")).write.mode("error").text(path)


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)$", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)$", 2).cast("bigint").alias("count"),
    )


def _counted(spark: SparkSession, data_dir: str, normalize: bool, name: str) -> DataFrame:
    path = f"{run_folder(spark, name)}/counts"
    write_counts_text(ops.word_count(_lines(spark, data_dir), normalize=normalize), path)
    return read_counts_text(spark, path)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of all script lines with their counts, written as
    tab-separated text and read back."""
    return _counted(spark, data_dir, False, "word_count")


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, edge-stripped words with their counts."""
    return _counted(spark, data_dir, True, "word_count_normalized")


def counts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized counts as the text lines written."""
    path = f"{run_folder(spark, 'counts_export')}/counts"
    write_counts_text(ops.word_count(_lines(spark, data_dir), normalize=True), path)
    return spark.read.option("lineSep", "\n").text(path)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized words. Counts come from the two-phase
    aggregate (shuffle bounded by the vocabulary), so they are exact and meet
    any error bound."""
    counts = ops.word_count(_lines(spark, data_dir), normalize=True)
    return ops.top_words(counts, k).select("word", F.col("count").alias("approx_count"))


def select_field(spark: SparkSession, data_dir: str, index: int = 1) -> DataFrame:
    """Field ``index`` of every script line, written as bare text lines."""
    fields = ops.select_fields(_lines(spark, data_dir), index)
    fields.select("field").write.mode("error").text(f"{run_folder(spark, 'select_field')}/fields")
    return fields


def quoted_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_script_lines(_lines(spark, data_dir))


@contextmanager
def using_database(spark: SparkSession, name: str, location: str):
    """Create ``name`` if missing and make it the current database for the
    block, restoring the previous one afterwards."""
    previous = spark.catalog.currentDatabase()
    ensure_database(spark, name, location)
    spark.catalog.setCurrentDatabase(name)
    try:
        yield name
    finally:
        spark.catalog.setCurrentDatabase(previous)


def load_dialogue_table(
    spark: SparkSession, lines: DataFrame, database: str, table: str, location: str, loads: int = 1
) -> DataFrame:
    """Create the commented dialogue table and append the parsed scripts to it
    ``loads`` times (each load appends; the source stays in place)."""
    with using_database(spark, database, f"{work_root(spark)}/nightlog/warehouse/{database}.db"):
        create_table(spark, f"{database}.{table}", SCRIPT_DIALOG_SCHEMA, location, DIALOGUE_COMMENT, replace=True)
        parsed = ops.parse_script_lines(lines)
        for _ in range(loads):
            append(parsed, f"{database}.{table}")
        if table not in table_names(spark, database):
            raise RuntimeError(f"{database} does not list {table}")
    return spark.table(f"{database}.{table}")


def dialog_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all scripts into a fresh dialogue table twice; return its rows."""
    location = f"{run_folder(spark, 'dialogue')}/table"
    return load_dialogue_table(spark, _lines(spark, data_dir), "scripts", "dialogue", location, loads=2)


def top_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scripts into the dialogue table, then rank its 12 busiest speakers."""
    location = f"{run_folder(spark, 'top_speakers')}/table"
    table = load_dialogue_table(spark, _lines(spark, data_dir), "scripts", "dialogue_ranked", location)
    return ops.top_speakers(table, 12)


def top_speakers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 busiest speakers of the already loaded dialogue table."""
    return ops.top_speakers(read_table(spark, data_dir, "dialogs"), 12)


def speaker_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.speaker_word_counts(ops.parse_script_lines(_lines(spark, data_dir)))


def speaker_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.speaker_top_words(ops.parse_script_lines(_lines(spark, data_dir)))


def write_script_files(lines: DataFrame, root: str) -> None:
    """One text file per script (``<root>/script_id=<id>/part-*.txt``) holding
    its lines in line order, each ended by a line feed."""
    (
        lines.repartition("script_id")
        .sortWithinPartitions("script_id", "line_no")
        .select("script_id", "value")
        .write.mode("error")
        .partitionBy("script_id")
        .text(root)
    )


def text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every script as a text file, then scan them back from several
    paths at once as numbered lines."""
    root = f"{run_folder(spark, 'scripts')}/text"
    write_script_files(_lines(spark, data_dir), root)
    paths = [path for _, path in list_partition_dirs(spark, root, "script_id")]
    lines = read_lines(spark, paths, base_path=root)
    return lines.select(F.col("script_id").cast("bigint"), "line_no", "value")


def speaker_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network of speakers: who answers whom, and how often."""
    return ops.speaker_exchanges(_lines(spark, data_dir))


def _index_part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def write_search_index(lines: DataFrame, path: str) -> None:
    """Write the inverted index of ``lines``, replacing an earlier one. Words are
    dealt into folders by their hash and sorted within files."""
    index = ops.search_index(lines).withColumn("part", _index_part(F.col("word")))
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = index.repartitionByRange(tasks, "part", "word", "script_id").sortWithinPartitions("part", "word", "script_id")
    spread.write.mode("overwrite").partitionBy("part").parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index entries of one normalized word; reads only the word's folder."""
    return spark.read.parquet(path).where((F.col("part") == _index_part(F.lit(word))) & (F.col("word") == word)).drop("part")


def script_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index of all scripts and return its entries."""
    path = f"{run_folder(spark, 'search_index')}/index"
    write_search_index(_lines(spark, data_dir), path)
    return spark.read.parquet(path).drop("part")


def analyse_text_files(spark: SparkSession, paths: str | list[str], output: str, field: int = 1) -> DataFrame:
    """Analyse quoted script files at ``paths`` (one or more files, folders or patterns)
    and write three sets of text lines under ``output``, which must not exist yet:

    * ``words``: every normalized word, a tab and its count, in word order within files;
    * ``fields``: field ``field`` (from 0) of every line, or the whole line without one;
    * ``speakers``: the 12 busiest speakers, a tab and their lines, most first.

    Line 1 of each file is its header. The sets appear together when all are complete.
    Returns the lines written.
    """
    fs, path = file_system(spark, output)
    if fs.exists(path(output)):
        raise FileExistsError(output)
    parent, _, name = output.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    lines = read_lines(spark, paths).withColumn("script_id", F.col("path"))
    write_counts_text(ops.word_count(lines, normalize=True), f"{staging}/words")
    ops.select_fields(lines, field).select("field").write.text(f"{staging}/fields")
    speakers = ops.top_speakers(ops.parse_script_lines(lines), 12)
    speakers.select(F.concat_ws("\t", "character", F.col("lines").cast("string"))).coalesce(1).write.text(f"{staging}/speakers")
    fs.mkdirs(path(output).getParent())
    if not fs.rename(path(staging), path(output)):
        raise OSError(f"could not move {staging} to {output}")
    written = [
        spark.read.option("lineSep", "\n").text(f"{output}/{dataset}").select(F.lit(dataset).alias("dataset"), "value")
        for dataset in ("words", "fields", "speakers")
    ]
    return written[0].unionByName(written[1]).unionByName(written[2])


def script_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of the scripts' dialogue, how often they stand together and how
    often they would by chance."""
    pairs = ops.phrases(ops.parse_script_lines(_lines(spark, data_dir)))
    return ops.expected_by_chance(materialize(pairs, f"{run_folder(spark, 'phrases')}/pairs"))


def clean_dialogue(spark: SparkSession, dialogue: DataFrame, folder: str) -> DataFrame:
    """Clean a loaded dialogue table (``script_id``, ``line``, ``character``, ``dialog``) of
    header rows, repeated loads and variant spellings of speakers. Writes under ``folder``:

    * ``dialogue``: the cleaned table, which is returned
    * ``spellings``: every replaced spelling and what replaced it
    * ``dropped``: per script the rows dropped as ``headers`` and as ``copies``
    """
    once = materialize(dialogue.where(~ops.is_header()).distinct(), f"{folder}/distinct")
    spellings = materialize(ops.speaker_spellings(once), f"{folder}/spellings")
    cleaned = materialize(ops.unify_speakers(once, spellings), f"{folder}/dialogue")
    rows = dialogue.groupBy("script_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(ops.is_header()).alias("headers"))
    left = cleaned.groupBy(F.col("script_id").alias("_script")).agg(F.count(F.lit(1)).alias("left"))
    dropped = rows.join(left, F.col("script_id").eqNullSafe(F.col("_script")), "left")
    copies = F.col("rows") - F.col("headers") - F.coalesce("left", F.lit(0))
    dropped.select("script_id", "headers", copies.alias("copies")).write.parquet(f"{folder}/dropped")
    return cleaned


def dialog_table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded dialogue table without header rows, double loads and variant names."""
    return clean_dialogue(spark, read_table(spark, data_dir, "dialogs"), run_folder(spark, "clean_dialogue"))
