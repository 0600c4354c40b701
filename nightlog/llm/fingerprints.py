"""Document fingerprints that tell how much two versions differ.

A text's paragraphs are hashed into the cells of an invertible Bloom lookup
table. Subtracting the tables of two versions cancels what they share; peeling
the cells that hold a single digest recovers the differing paragraphs. Tables that
cannot be peeled are built again, larger. Everything is built-in Spark
expressions; a table is a set of rows, one for each cell that is not empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder

#: Long paragraphs are wrapped at the end of a word: after 50 characters, then after every 200.
#: Where no word ends within 50 more, as in text without spaces, they are wrapped there.
PARAGRAPH = r"(?m)^[^\n]{50}\S{0,50}|[^\n]{200}\S{0,50}|[^\n]+"
#: A table has three parts; each digest has one cell in each, given by other bits of the digest.
SHIFTS = (8, 24, 40)
#: Cells in a part of the stored fingerprint.
STORED = 4
#: Each round peels one part of the table; tables that are large enough need fewer rounds.
ROUNDS = 15


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def fingerprint(digests: Column) -> Column:
    """A small table of a text's digests as text: for each part the numbers of
    digests in its cells, packed, and the exclusive or of each cell's digests."""
    zero = F.lit(0).cast("long")
    fields = []
    for shift in SHIFTS:

        def place(digest: Column, shift: int = shift) -> Column:
            return F.shiftright(digest, shift).bitwiseAND(STORED - 1)

        one = F.lit(1).cast("long")
        fields.append(F.aggregate(digests, zero, lambda n, d: n + F.call_function("shiftleft", one, (place(d) * 16).cast("int"))))
        for cell in range(STORED):
            fields.append(F.aggregate(digests, zero, lambda x, d: F.when(place(d) == cell, x.bitwiseXOR(d)).otherwise(x)))
    return F.lower(F.concat_ws("-", *(F.hex(f) for f in fields)))


def _cell(digest: Column, part: int, size: Column | str) -> Column:
    """The number of the digest's cell in a part: parts alternate."""
    size = F.col(size) if isinstance(size, str) else size
    return F.shiftright(digest, SHIFTS[part]).bitwiseAND(size - 1).cast("int") * len(SHIFTS) + part


def count_differences(versions: DataFrame, scale: int = 1) -> DataFrame:
    """``row``, ``pair`` and ``different`` for ``versions`` (``row``, ``pair``,
    and the digest sets ``left`` and ``right``): how many digests are in only one
    of the sets, as peeled from their subtracted tables, or null if cells are
    left. Pairs without differences have no row. ``scale`` enlarges the tables.

    Rows are shuffled once, before they are spread into cells.
    """
    total = F.size("left") + F.size("right")
    size = F.greatest(F.lit(8), F.pow(F.lit(2), F.ceil(F.log2(total / 2 + 1)))).cast("long") * scale

    def signed(side: str, sign: int) -> Column:
        return F.transform(side, lambda d: F.struct(F.lit(sign).cast("long").alias("n"), d.alias("key")))

    digests = versions.repartition("row").select("row", "pair", size.alias("size"), F.inline(F.concat(signed("left", 1), signed("right", -1))))
    every = F.array(*(_cell(F.col("key"), part, "size") for part in range(len(SHIFTS))))
    entries = digests.withColumn("check", F.xxhash64("key")).select("row", "pair", "size", F.explode(every).alias("cell"), "n", "key", "check")

    def table(entries: DataFrame) -> DataFrame:
        added = entries.groupBy("row", "pair", "size", "cell").agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
        return added.where("n <> 0 OR key <> 0")

    cells = table(entries)
    for number in range(ROUNDS):
        part = number % len(SHIFTS)
        alone = (F.col("cell") % len(SHIFTS) == part) & (F.abs("n") == 1) & (F.col("check") == F.xxhash64("key")) & (F.col("cell") >= 0)

        def entry(cell: Column, n: Column, key: Column | str = "key", check: Column | str = "check") -> Column:
            key, check = (F.col(c) if isinstance(c, str) else c for c in (key, check))
            return F.struct(cell.alias("cell"), n.alias("n"), key.alias("key"), check.alias("check"))

        # A digest alone in its cell leaves the others, too, and is counted in cell -1.
        nothing = F.lit(0).cast("long")
        others = [entry(_cell(F.col("key"), p, "size"), -F.col("n")) for p in range(len(SHIFTS)) if p != part]
        peeled = F.array(*others, entry(F.lit(-1), F.lit(1).cast("long"), nothing, nothing))
        cells = table(cells.select("row", "pair", "size", F.inline(F.when(alone, peeled).otherwise(F.array(entry(F.col("cell"), F.col("n")))))))
    left = F.count(F.when(F.col("cell") >= 0, 1))
    return cells.groupBy("row", "pair").agg(F.when(left == 0, F.max("n")).alias("different"))


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``next_text``, that of the next row
    by id, after the last that of the first. Rows without an id come first.

    Rows are dealt into ``parts`` ranges of ids; the first row of each range is
    also sent to the range before it, so texts are shuffled once and no task
    sees more than a range.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    (bounds,) = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()
    bounds = sorted(set(bounds or [0]))
    doc_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    # The bounds below an id are counted in whole steps first, and then within one step.
    step = math.isqrt(len(bounds)) + 1
    below = [F.lit(values).cast("array<long>") for values in (bounds[step - 1 :: step], bounds)]
    skipped = F.size(F.filter(below[0], lambda b: b < doc_id)) * step
    ranged = rows.withColumn("range", skipped).withColumn(
        "range", F.col("range") + F.size(F.filter(F.slice(below[1], F.col("range") + 1, F.lit(step)), lambda b: b < doc_id))
    )
    firsts = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min(doc_id)).collect())
    guests = [(number, first, before) for (before, _), (number, first) in zip(firsts[-1:] + firsts, firsts)]
    guests = F.broadcast(rows.sparkSession.createDataFrame(guests, "first_range int, first_id long, before int"))
    ranged = ranged.join(guests, (F.col("range") == F.col("first_range")) & (doc_id == F.col("first_id")), "left")
    places = F.filter(
        F.array(F.struct(F.col("range").alias("part"), F.lit(0).alias("guest")), F.struct(F.col("before").alias("part"), F.lit(1).alias("guest"))),
        lambda p: p.part.isNotNull(),
    )
    order = Window.partitionBy("part").orderBy("guest", "doc_id", "text")
    placed = ranged.select("doc_id", "text", F.inline(places)).withColumn("next_text", F.lead("text").over(order))
    return placed.where("guest = 0").select("doc_id", "text", "next_text")


def compare_versions(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id``, ``text``) and an edited
    version, whose last half is replaced by the beginning of the next text, and
    tell how alike the text is to the edited and to the next one: the share of
    their paragraphs that both have, 1 if neither has any.

    Null texts are empty; equal rows follow each other; other columns are
    ignored; an empty table gives an empty result.
    """
    folder = run_folder(spark, "fingerprints")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    kept = F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half)
    versions = (
        with_next_text(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.concat(kept, F.substr("next_text", F.lit(1), half)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            paragraph_digests(F.col("text")).alias("own"),
            paragraph_digests(F.col("edited")).alias("edited"),
            paragraph_digests(F.col("next_text")).alias("next"),
        )
    )
    versions = materialize(versions, f"{folder}/versions")

    sides = F.array(*(F.struct(F.lit(p).alias("pair"), F.col("own").alias("left"), F.col(p).alias("right")) for p in ("edited", "next")))
    pairs = versions.select("row", F.inline(sides))
    counted = materialize(count_differences(pairs), f"{folder}/differences-1")
    known, scale = counted.where("different IS NOT NULL"), 1
    while not (stuck := counted.where("different IS NULL")).isEmpty():
        scale *= 2
        counted = materialize(count_differences(pairs.join(stuck.select("row", "pair"), ["row", "pair"]), scale), f"{folder}/differences-{scale}")
        known = known.unionByName(counted.where("different IS NOT NULL"))

    different = {p: F.coalesce(F.sum(F.when(F.col("pair") == p, F.col("different"))), F.lit(0)).alias(f"{p}_differs") for p in ("edited", "next")}

    def likeness(pair: str) -> Column:
        total = F.size("own") + F.size(pair)
        return F.when(total == 0, 1.0).otherwise(1 - F.coalesce(f"{pair}_differs", F.lit(0)) / total).alias(f"near_{pair}")

    return versions.join(known.groupBy("row").agg(*different.values()), "row", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness("edited"),
        likeness("next"),
    )
