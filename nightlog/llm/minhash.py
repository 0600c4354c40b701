"""Near duplicates by MinHash with sequential Bayesian verification.

Documents are sets of word shingles. Documents whose signatures agree in a band
share a bucket and become candidates. Their signatures are compared batch by
batch; a pair is dropped as soon as the posterior probability of reaching the
required similarity is below a chosen miss probability. Survivors are verified on
their full sets.

Crowded buckets are not expanded into all pairs. Their members are first compared
with the bucket's smallest document, and linked documents form components; only
members of different components are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm.bitmaps import may_be_among
from nightlog.llm.wordcodes import slices
from nightlog.operators.components import connected_components
from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder

WORDS = 5
SIMILARITY = (75, 100)
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 16
#: Chance at which a pair that is similar enough may be dropped unverified.
MISS = 1e-5
#: Members of a crowded bucket that one task compares with as many others.
BLOCK = 512

_random = np.random.default_rng(20)


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_CODES, MULTIPLIERS, WORD_FACTORS, ROW_FACTORS, BAND_FACTORS = _odd(256), _odd(HASHES), _odd(WORDS), _odd(ROWS), _odd(BANDS)
BASE = int(_odd(1)[0])
LOWER = bytes(range(256)).lower()
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text: runs of anything but ASCII white
    space, with A-Z lower-cased."""
    data = np.frombuffer((text or "").encode().translate(LOWER) + b" ", dtype=np.uint8)
    white = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    if not white[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # Polynomial hashes of all prefixes; a word's is the difference of two, shifted to the start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * _powers(BASE, len(data)), dtype=np.uint64)])
    back = _powers(pow(BASE, -1, 1 << 64), len(data))
    return _mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of five words; a shorter
    text is one shingle, a text without words has none."""
    words = word_hashes(text)
    n = min(WORDS, len(words))
    if not n:
        return words
    windows = len(words) - n + 1
    return np.unique(_mix(sum(words[i : i + windows] * WORD_FACTORS[i] for i in range(n)) + np.uint64(n)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, 32 bits each."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (MULTIPLIERS[:, None] * shingles[None, i : i + 1024]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(signed: np.ndarray) -> np.ndarray:
    rows = _mix(signed.astype(np.uint64).reshape(BANDS, ROWS) * ROW_FACTORS).sum(axis=1, dtype=np.uint64)
    return _mix(rows + BAND_FACTORS).view(np.int64)


def least_matches(batch: int = BATCH, miss: float = MISS) -> list[int]:
    """After each batch, the fewest equal hashes that leave a pair a chance above
    ``miss`` of being similar enough, if every similarity is equally likely before."""
    wanted, out = SIMILARITY[0] / SIMILARITY[1], []
    for n in range(batch, HASHES + 1, batch):
        chance, matches = 0.0, -1
        while chance <= miss:
            matches += 1
            chance += comb(n + 1, matches) * wanted**matches * (1 - wanted) ** (n + 1 - matches)
        out.append(matches)
    return out


def surviving(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of signatures, or of their first batches, that no batch rules
    out, and their matches."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for i, least in enumerate(least_matches()[: left.shape[1] // BATCH]):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive, matches


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two full sets are similar enough."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return SIMILARITY[1] * shared >= SIMILARITY[0] * (len(a) + len(b) - shared)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(len(column), -1)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and
    ``signature``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                sets = [shingle_set(t) for t in texts[a:b]]
                signed = [signature(s) for s in sets]
                keys = [s.sum(dtype=np.uint64).tobytes() + _mix(s + np.uint64(1)).sum(dtype=np.uint64).tobytes() for s in sets]
                yield pa.record_batch(
                    [
                        batch.column(0)[a:b],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array([s.tobytes() for s in signed], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, signature binary"
    )


def band_entries(signatures: DataFrame) -> DataFrame:
    """One row for each band of each signature: ``doc_id`` and the bucket's ``key``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [band_keys(s) for s in _signatures(batch.column(1))]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), BANDS)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(np.concatenate([*found, ids[:0]]), pa.int64())], names=["doc_id", "key"])

    return signatures.select("doc_id", "signature").mapInArrow(keys, "doc_id long, key long")


def prune_pairs(pairs: DataFrame, signatures: DataFrame, folder: str) -> DataFrame:
    """Pairs ``a``, ``b`` that survive the comparison of signatures. The first batch is
    compared by itself: it rules out most pairs, and whole signatures are only sent
    for the rest."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                alive, _ = surviving(_signatures(batch.column(2)), _signatures(batch.column(3)))
                yield batch.select([0, 1]).take(pa.array(alive))

    def compared(pairs: DataFrame, signatures: DataFrame, part: Column) -> DataFrame:
        left = signatures.select(F.col("doc_id").alias("a"), part.alias("left"))
        right = signatures.select(F.col("doc_id").alias("b"), part.alias("right"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(prune, "a long, b long")

    first = materialize(compared(pairs, signatures, F.substring("signature", 1, 4 * BATCH)), f"{folder}/first-batch")
    ends = first.select(F.explode(F.array("a", "b")).alias("doc_id"))
    return compared(first, signatures.where(may_be_among(ends)), F.col("signature"))


def crowded_links(buckets: DataFrame, signatures: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Links ``a``, ``b`` between members of different components of the same
    bucket, verified on their full sets; one for each two components that a task
    finds linked.

    ``buckets`` has ``key``, ``doc_id`` and ``component``. In each bucket all
    members are compared with those outside its largest component, a block of each
    in a task, and each pair only in the first band in which it agrees. Signatures
    alone are compared first; full sets follow for members of surviving pairs.
    """
    sizes = buckets.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("key").agg(
        F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("components")
    )
    mixed = mixed.where("components > 1").select(
        "key",
        F.col("main.component").alias("main"),
        F.ceil(F.col("members") / BLOCK).cast("int").alias("rows"),
        F.ceil((F.col("members") - F.col("main.n")) / BLOCK).cast("int").alias("columns"),
    )
    signatures = signatures.select("doc_id", "signature")
    members = buckets.join(mixed, "key").join(signatures, "doc_id")
    spread = F.xxhash64("doc_id")

    def dealt(rows: DataFrame, own: str, other: str, side: int) -> DataFrame:
        own_block = F.pmod(spread, F.col(own)).cast("int")
        placed = rows.select("*", own_block.alias(f"{own}_block"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"))
        return placed.select("key", "rows_block", "columns_block", F.lit(side).alias("side"), "doc_id", "component", "signature")

    both = dealt(members, "rows", "columns", 0).unionByName(dealt(members.where("component <> main"), "columns", "rows", 1))

    def partners(group: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Each row of side 1 with those of side 0 that it may be linked with, the
        likeliest first."""
        components, side = group["component"].to_numpy(), group["side"].to_numpy()
        signed = np.frombuffer(b"".join(group["signature"]), dtype=np.uint32).reshape(-1, HASHES)
        key, rows = group["key"].iloc[0], np.flatnonzero(side == 0)
        for i in np.flatnonzero(side == 1):
            other = rows[components[rows] != components[i]]
            alive, matches = surviving(np.broadcast_to(signed[i], (len(other), HASHES)), signed[other])
            other = other[alive]
            agree = (signed[other] == signed[i]).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
            here = band_keys(signed[i])[agree] == key
            yield i, other[here][np.argsort(-matches[here], kind="stable")]

    def hopeful(group: pd.DataFrame) -> pd.DataFrame:
        paired = np.zeros(len(group), dtype=bool)
        for i, others in partners(group):
            paired[others] = True
            paired[i] |= len(others) > 0
        return group.loc[paired, ["key", "rows_block", "columns_block", "side", "doc_id", "component"]]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, components = group["doc_id"].to_numpy(), group["component"].to_numpy()
        shingles = group["shingles"].to_numpy()
        merged: dict[int, int] = {}
        links = []

        def whole(component: int) -> int:
            while component in merged:
                component = merged[component]
            return component

        for i, others in partners(group):
            for j in others.tolist():
                own, its = whole(int(components[i])), whole(int(components[j]))
                if own != its and similar(shingles[i], shingles[j]):
                    merged[own] = its
                    links.append((int(ids[i]), int(ids[j])))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    blocks = ["key", "rows_block", "columns_block"]
    paired = both.groupBy(*blocks).applyInPandas(hopeful, "key long, rows_block int, columns_block int, side int, doc_id long, component long")
    paired = materialize(paired, f"{folder}/paired")
    sets = full_sets(docs, paired.select("doc_id").distinct())
    return paired.join(signatures, "doc_id").join(sets, "doc_id").groupBy(*blocks).applyInPandas(compare, "a long, b long")


def full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``ids``, one row for each id."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                yield pa.record_batch([batch.column(0)[a:b], pa.array([shingle_set(t).view(np.int64) for t in texts[a:b]], pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    # Most documents are left out where they are read, so that their texts are not shuffled.
    # Texts are told apart before they become sets, which are larger and don't compress.
    likely = docs.select(F.col("doc_id").cast("long"), "text").where(may_be_among(ids))
    wanted = likely.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return wanted.mapInArrow(sets, "doc_id long, shingles array<long>")


def verify_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough. The sets are
    compared one pair at a time, so that long texts never pile up in a batch."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("both"))
    return joined.where(F.col("shared") * SIMILARITY[1] >= (F.col("both") - F.col("shared")) * SIMILARITY[0]).select("a", "b")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether that is its own) of every row of ``docs``.

    Texts without words are linked with nothing. Rows that share an id are one
    document and are kept or not together. Rows without an id are not linked:
    their component is null and they are kept. Other columns are ignored.
    """
    folder = run_folder(spark, "minhash")
    prints = materialize(fingerprints(docs), f"{folder}/fingerprints")
    usable = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Documents with equal sets are one class; only its smallest document is compared with others.
    classes = materialize(usable.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first")), f"{folder}/classes")
    firsts = classes.select(F.col("first").alias("doc_id"))
    signatures = usable.join(firsts, "doc_id", "left_semi").select("doc_id", "signature").dropDuplicates(["doc_id"])
    signatures = materialize(signatures, f"{folder}/signatures")

    entries = band_entries(signatures)
    hubs = entries.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    hubs = materialize(hubs, f"{folder}/hubs")  # few keys recur: Spark then knows the table's size before it joins
    buckets = materialize(entries.join(hubs, "key"), f"{folder}/buckets")
    stars = buckets.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    stars = materialize(prune_pairs(stars, signatures, folder), f"{folder}/stars")

    ends = stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(full_sets(docs, ends), f"{folder}/sets")
    links = materialize(verify_pairs(stars, sets), f"{folder}/links")
    components = connected_components(links, f"{folder}/components")
    own = components.withColumnRenamed("node", "doc_id")
    crowded = buckets.where("members > 2").select("key", "doc_id").join(own, "doc_id", "left")
    crowded = crowded.withColumn("component", F.coalesce("component", "doc_id"))
    rest = materialize(crowded_links(crowded, signatures, docs, folder), f"{folder}/crowded")
    if not rest.isEmpty():
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(rest), f"{folder}/all-components")

    # Classes that share an id through repeated rows are one, too.
    placed = classes.join(components, classes["first"] == components["node"], "left").withColumn("component_id", F.coalesce("component", "first"))
    placed = placed.select("n_shingles", "set_key", "component_id")
    result = prints.select("doc_id", "n_shingles", "set_key").join(placed, ["n_shingles", "set_key"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("component_id").isNull() | (F.col("component_id") == F.col("doc_id"))
    )
