"""Packing token sequences by first-fit decreasing in randomised groups.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are
dealt at random into groups of bounded size; each group packs its own pieces,
longest first, into the first sequence with room, found in a tournament tree of
the room left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm.wordcodes import runs, word_ids
from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder

CAPACITY = 2048
END_ID = 1
#: Mean number of pieces in a group: enough for little padding, and small in memory.
GROUP_PIECES = 8192
#: Characters tokenised at once: many, as each distinct word is handled once, but bounded in memory.
SLICE_CHARS = 2_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in the bin) of each piece. The tree's leaves are bins and
    hold their room; every inner node holds the most room below it."""
    width = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * width)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < width:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - width, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it into pieces of
    at most ``capacity`` ids, with the checksum of each piece's ids."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_ids(tokenizer_path)
        for batch in batches:
            sizes = pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for a, b in runs(sizes, SLICE_CHARS):
                ids, bounds = codes.encode(batch.column(1)[a:b])
                rows = []
                for doc_id, i, j in zip(batch.column(0)[a:b].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    tokens = j - i + 1
                    for start in range(0, tokens, capacity):
                        stop = min(start + capacity, tokens)
                        checksum = zlib.crc32(ids[i + start : min(i + stop, j)])
                        rows.append((doc_id, start, stop - start, zlib.crc32(end, checksum) if stop == tokens else checksum, tokens))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    texts = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), texts).mapInArrow(cut, PIECES)


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into sequences of at most
    ``capacity`` ids: one row per piece with its ``sequence_id`` and ``offset``.

    Null texts are empty and still take their end id; equal rows are packed once
    each; other columns are ignored; an empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity), f"{run_folder(spark, 'packing')}/pieces")
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(part["length"].to_numpy(), capacity)
        part["sequence_id"] = (part.pop("packing_group").to_numpy() << 32) + bins
        return part.assign(offset=offsets)

    # The checksum also spreads rows that share an id.
    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("packing_group", dealt).groupBy("packing_group").applyInPandas(
        pack, f"{PIECES}, sequence_id long, offset long"
    )
