"""Text jobs: word counts, field selection, quoted script parsing and speaker
rankings.

Counting is a two-phase aggregate: each task counts its own words and only
(word, partial count) pairs are shuffled, so shuffle volume is bounded by the
vocabulary, not the text size. Rankings use top-k sorts that keep k rows per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlog.functions.numeric import strip_blanks
from nightlog.functions.text import normalized_words, select_field, tokens

# A data line of a quoted script: "N" "SPEAKER" "dialogue". The speaker runs to
# the next quote; the dialogue follows the next '" "' and runs to the last quote.
SCRIPT_LINE = r'(?s)^"([0-9]+)" "([^"]*).*?" "(.*)"[^"]*$'


def words(lines: DataFrame, col: str = "value", normalize: bool = False) -> DataFrame:
    """One row per token (or normalized word) of every line."""
    arr = normalized_words(F.col(col)) if normalize else tokens(F.col(col))
    return lines.select(F.explode(arr).alias("word"))


def word_count(lines: DataFrame, col: str = "value", normalize: bool = False) -> DataFrame:
    """(word, count) over all lines."""
    return words(lines, col, normalize).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def counts_as_lines(counts: DataFrame) -> DataFrame:
    """``word<TAB>count`` text lines."""
    return counts.select(F.concat_ws("\t", F.col("word"), F.col("count").cast("string")).alias("value"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def select_fields(lines: DataFrame, index: int = 1, col: str = "value", keys=("script_id", "line_no")) -> DataFrame:
    """Field ``index`` of every line (the whole line when out of range). Map
    only: no shuffle."""
    return lines.select(*keys, select_field(F.col(col), index).alias("field"))


def parse_script_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Dialogue rows ``(script_id, line, character, dialog)`` of quoted script
    lines. Line 1 of each script (the header) and lines that are not data lines
    (blank lines, stage directions) are skipped; names are kept as written;
    ``\\"`` in the dialogue reads as a quote."""
    value = F.col(col)
    return lines.filter((F.col("line_no") != 1) & value.rlike(SCRIPT_LINE)).select(
        "script_id",
        F.regexp_extract(value, SCRIPT_LINE, 1).try_cast("int").alias("line"),
        F.regexp_extract(value, SCRIPT_LINE, 2).alias("character"),
        F.replace(F.regexp_extract(value, SCRIPT_LINE, 3), F.lit('\\"'), F.lit('"')).alias("dialog"),
    )


def speaker_order() -> list[Column]:
    return [F.col("lines").desc(), F.col("character").asc_nulls_first()]


def top_speakers(dialogue: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` speakers with the most lines, most first, ties by name (null
    first, then code-point order)."""
    counts = dialogue.groupBy("character").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(*speaker_order()).limit(k)


def speaker_word_counts(dialogue: DataFrame) -> DataFrame:
    """Per speaker: dialogue lines and normalized words spoken."""
    return dialogue.groupBy("character").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size(normalized_words(F.col("dialog")))).cast("bigint").alias("words")
    )


def speaker_top_words(dialogue: DataFrame, speakers: int = 12, k: int = 10) -> DataFrame:
    """For each of the busiest ``speakers``, their ``k`` most frequent words.

    Word counts are aggregated per (speaker, word) first, so the per-speaker
    ranking window sees at most one row per distinct word of a speaker (the
    lead speaker's rows are bounded by the vocabulary, not by their lines).
    The speaker list is at most ``speakers`` rows and is broadcast.
    """
    top = top_speakers(dialogue, speakers).select("character")
    spoken = dialogue.join(F.broadcast(top), "character", "left_semi")
    counts = (
        spoken.select("character", F.explode(normalized_words(F.col("dialog"))).alias("word"))
        .groupBy("character", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    by_speaker = Window.partitionBy("character").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(by_speaker).cast("int"))
        .filter(F.col("rank") <= k)
        .select("character", "rank", "word", "count")
    )


def speaker_exchanges(lines: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Who answers whom: per ordered pair of speakers (``speaker``, then
    ``answered_by``) how often one data line follows the other's in a script, and
    in how many scripts. Other lines in between don't matter.

    Scripts are ordered in chunks of lines, which are then joined at their ends, so
    that a long script is spread over tasks.
    """
    value = F.col("value")
    spoken = lines.where((F.col("line_no") != 1) & value.rlike(SCRIPT_LINE)).select(
        "script_id", F.floor(F.col("line_no") / chunk).alias("chunk"), "line_no", F.regexp_extract(value, SCRIPT_LINE, 2).alias("answered_by")
    )
    within = Window.partitionBy("script_id", "chunk").orderBy("line_no")
    inside = spoken.select("script_id", F.lag("answered_by").over(within).alias("speaker"), "answered_by")
    ends = spoken.groupBy("script_id", "chunk").agg(
        F.min_by("answered_by", "line_no").alias("answered_by"), F.max_by("answered_by", "line_no").alias("last")
    )
    between = ends.select("script_id", F.lag("last").over(Window.partitionBy("script_id").orderBy("chunk")).alias("speaker"), "answered_by")
    turns = inside.unionByName(between).where("speaker <> answered_by")
    by_script = turns.groupBy("speaker", "answered_by", "script_id").agg(F.count(F.lit(1)).alias("n"))
    return by_script.groupBy("speaker", "answered_by").agg(F.sum("n").alias("exchanges"), F.count(F.lit(1)).alias("scripts"))


def search_index(lines: DataFrame) -> DataFrame:
    """Inverted index: per normalized word and script the number of occurrences and
    the ascending numbers of the lines that hold it."""
    found = lines.select("script_id", "line_no", F.explode(normalized_words(F.col("value"))).alias("word"))
    return found.groupBy("word", "script_id").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def phrases(dialogue: DataFrame) -> DataFrame:
    """Ordered pairs of neighbouring normalized words within a line of ``dialog``, with
    the number of their occurrences."""
    spoken = dialogue.select(normalized_words(F.col("dialog")).alias("words")).where(F.size("words") > 1)
    pairs = F.transform(F.slice("words", 2, F.size("words")), lambda word, i: F.struct(F.get("words", i).alias("first"), word.alias("second")))
    return spoken.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def expected_by_chance(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the count that they would have if words stood together by chance
    (``expected``)."""
    total = pairs.agg(F.sum("count")).first()[0]
    firsts = pairs.groupBy("first").agg(F.sum("count").cast("double").alias("_first"))
    seconds = pairs.groupBy("second").agg(F.sum("count").cast("double").alias("_second"))
    chance = F.col("_first") * F.col("_second") / F.lit(total)
    return pairs.join(firsts, "first").join(seconds, "second").select("first", "second", "count", chance.alias("expected"))


def is_header() -> Column:
    """A header line that was loaded as a row of dialogue."""
    named = F.lower(strip_blanks(F.col("character"))) == "character"
    return F.coalesce(F.col("line").isNull() & (F.col("dialog") == "dialog") & named, F.lit(False))


def speaker_spellings(dialogue: DataFrame) -> DataFrame:
    """``spelling`` and ``unified`` for every speaker's name that is to be replaced.
    Names that differ only in case and in blanks at their ends are one speaker, who gets
    the most frequent of them without these blanks, or the least of several."""
    name = strip_blanks(F.col("character"))
    names = dialogue.where("character IS NOT NULL").groupBy("character").agg(F.count(F.lit(1)).alias("n"))
    names = names.select("character", "n", name.alias("name"), F.lower(name).alias("speaker"))
    counted = names.groupBy("speaker", "name").agg(F.sum("n").alias("n"))
    chosen = counted.groupBy("speaker").agg(F.min(F.struct((-F.col("n")).alias("n"), "name")).getField("name").alias("unified"))
    return names.join(chosen, "speaker").where("character <> unified").select(F.col("character").alias("spelling"), "unified")


def unify_speakers(dialogue: DataFrame, spellings: DataFrame) -> DataFrame:
    """``dialogue`` with the names of ``spellings`` replaced, without repeated rows."""
    named = dialogue.join(spellings, F.col("character") == F.col("spelling"), "left")
    return named.withColumn("character", F.coalesce("unified", "character")).select(*dialogue.columns).distinct()
