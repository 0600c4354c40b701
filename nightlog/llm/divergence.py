"""Audit of a corpus's sources: how far the words of each stray from the others'.

Terms are counted column by column with Arrow inside the tasks that read the texts.
The partial counts are merged in shards, each with all counts of its terms, and the
shards add up the divergence of every pair of sources and find the most telling terms.
All arithmetic is on whole numbers, so results do not depend on how rows are split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlog.llm.wordcodes import runs
from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder

#: What stands between terms: every ASCII character but the letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Probabilities are counted in units of one over this.
UNITS = 1_000_000_000
#: Documents of its language that must hold a term.
MIN_DOCS = 3
TOP_TERMS = 200
#: Characters split at once, mean partial counts in a shard, and cells of a shard's
#: table of counts handled at once: all bound memory only.
SLICE_CHARS = 12_000_000
SHARD_ROWS = 500_000
BLOCK_CELLS = 4_000_000

COUNTS = "lang string, source string, term string, n long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of (lang, source, text) rows: ``n`` occurrences of each term in
    ``docs`` documents. Every group of rows also has an empty term."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)
        for a, b in runs(sizes, SLICE_CHARS):
            rows = batch.slice(a, b - a)
            # A line break before each text makes an empty term in front of it.
            texts = pc.binary_join_element_wise("", pc.ascii_lower(rows.column(2)), "\n")
            split = pc.split_pattern_regex(texts, SEPARATORS)
            terms = split.flatten().dictionary_encode()
            langs, sources = rows.column(0).dictionary_encode(), rows.column(1).dictionary_encode()
            in_docs = pa.table({"doc": pc.list_parent_indices(split), "term": terms.indices}).group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
            doc = in_docs["doc"]
            counts = (
                pa.table({"lang": langs.indices.take(doc), "source": sources.indices.take(doc), "term": in_docs["term"], "n": in_docs["count_all"]})
                .group_by(["lang", "source", "term"], use_threads=False)
                .aggregate([("n", "sum"), ("n", "count")])
                .combine_chunks()
            )
            columns = [d.dictionary.take(counts[c].combine_chunks()) for c, d in (("lang", langs), ("source", sources), ("term", terms))]
            columns += [counts[c].cast(pa.int64()).combine_chunks() for c in ("n_sum", "n_count")]
            yield pa.record_batch(columns, names=["lang", "source", "term", "n", "docs"])


def merge_shard(partial: pa.Table) -> pa.Table:
    """The counts of one shard's terms, without those in too few documents; ``docs``
    is 1 in one row of each term and 0 in its others."""
    merged = partial.group_by(["lang", "shard", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    codes = merged["term"].combine_chunks().dictionary_encode()
    order, terms = codes.indices.to_numpy(), len(codes.dictionary)
    held = np.zeros(terms, np.int64)
    np.add.at(held, order, merged["docs_sum"].to_numpy())
    first = np.zeros(len(order), np.int64)
    first[np.unique(order, return_index=True)[1]] = 1
    empty = pc.equal(merged["term"], "").to_numpy()
    columns = [merged[c] for c in ("lang", "shard", "source", "term", "n_sum")] + [pa.array(np.where(empty, 0, first))]
    named = pa.table(columns, names=["lang", "shard", "source", "term", "n", "docs"])
    return named.filter(pa.array((held[order] >= MIN_DOCS) | empty))


def probability(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNITS * (count + 1) / total), exact for totals up to 9 * 10^15: the
    quotient is found three digits at a time."""
    rest, quotient = count + 1, np.int64(0)
    for _ in range(3):
        rest = rest * 1000
        quotient = quotient * 1000 + rest // total
        rest = rest % total
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_shard(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """One shard's share of the divergence of all pairs of its language's sources,
    and its most telling terms of each source."""
    groups = groups.sort_by("from_source")
    lang, names = groups["in_lang"][0], groups["from_source"].combine_chunks()
    occurrences, kept_terms = groups["occurrences"].to_numpy(), groups["kept_terms"][0].as_py()
    codes = counts["term"].combine_chunks().dictionary_encode()
    column, row = codes.indices.to_numpy(), pc.index_in(counts["source"], names).to_numpy()
    order = np.argsort(column, kind="stable")
    column, row, number = column[order], row[order], counts["n"].to_numpy()[order]
    pairs, found = np.zeros((len(names), len(names)), np.int64), []
    step = max(1, BLOCK_CELLS // len(names))
    for start in range(0, len(codes.dictionary), step):
        width = min(step, len(codes.dictionary) - start)
        some = slice(*np.searchsorted(column, (start, start + width)))
        table = np.zeros((len(names), width), np.int64)
        table[row[some], column[some] - start] = number[some]
        p = probability(table, (occurrences + kept_terms)[:, None])
        whole = probability(table.sum(axis=0), occurrences.sum() + kept_terms)
        for i in range(len(names)):
            pairs[:, i] += divergence(p, p[i]).sum(axis=1)
            telling = np.flatnonzero((table[i] > 0) & (p[i] > whole))
            found.append((np.full(len(telling), i), telling + start, divergence(p[i][telling], whole[telling])))
    of, other = np.nonzero(~np.eye(len(names), dtype=bool))
    parts = [pa.table({"source": names.take(pa.array(of)), "part": pa.repeat("pair", len(of)), "item": names.take(pa.array(other)), "value": pairs[of, other]})]
    for i, terms, values in found:
        best = pa.table({"source": names.take(pa.array(i)), "part": pa.repeat("term", len(i)), "item": codes.dictionary.take(pa.array(terms)), "value": values})
        parts.append(best.take(pc.select_k_unstable(best, min(TOP_TERMS, len(best)), sort_keys=[("value", "descending"), ("item", "ascending")])) if len(best) else best)
    shares = pa.concat_tables(parts)
    return shares.add_column(0, "lang", pa.repeat(lang, len(shares)))


def audit_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How the sources of each language differ, from all rows of ``docs`` (``lang``,
    ``source``, ``text``).

    For every source, part ``pair`` ranks all other sources of its language by
    divergence from them, and part ``term`` up to 200 terms that it uses more than
    the language as a whole. Nulls are read as empty; repeated rows count each time;
    other columns are ignored; sources without terms are compared all the same; an
    empty table gives an empty result.
    """
    folder = run_folder(spark, "divergence")
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = materialize(filled.mapInArrow(count_terms, COUNTS), f"{folder}/partial")
    shards = max(1, math.ceil(partial.count() / SHARD_ROWS))
    sharded = partial.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    merged = sharded.groupBy("lang", "shard").applyInArrow(merge_shard, "lang string, shard long, source string, term string, n long, docs long")
    merged = materialize(merged, f"{folder}/merged")
    counts, by_lang = merged.where("term != ''"), Window.partitionBy("in_lang")
    groups = (
        # New columns: Spark mixes up those of two cogrouped tables that come from the same one.
        merged.select(F.col("lang").alias("in_lang"), F.col("source").alias("from_source"), "term", "n", "docs")
        .groupBy("in_lang", "from_source")
        .agg(F.sum(F.when(F.col("term") != "", F.col("n")).otherwise(0)).alias("occurrences"), F.sum("docs").alias("kept_terms"))
        .withColumn("kept_terms", F.sum("kept_terms").over(by_lang))
        .withColumn("in_shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    )
    shares = counts.groupBy("lang", "shard").cogroup(groups.groupBy("in_lang", "in_shard")).applyInArrow(
        compare_shard, "lang string, source string, part string, item string, value long"
    )
    shares = materialize(shares, f"{folder}/shares")
    # Each term is in one shard, but all shards have a share of every pair.
    pairs = shares.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = shares.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", rank).unionByName(terms)
