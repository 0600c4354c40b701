"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A chunk's first and last tokens depend on where it was cut. Neighbouring chunks
therefore overlap, and their tokens are spliced at a position where both have a
token boundary and the tokenizer must have one: where a space follows another
character. If an overlap has no such position, it is widened.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.wordcodes import slices, tokenizer, word_counts

#: Characters in a chunk; longer documents are encoded in several.
CHUNK = 65_536
OVERLAP = 256
STABLE = re.compile(r"(?<=\S) ")


def token_starts(path: str, text: str, start: int, end: int) -> np.ndarray:
    """Where the tokens of ``text[start:end]`` begin, as positions in ``text``."""
    (encoding,) = tokenizer(path).encode_batch([text[start:end]], add_special_tokens=False)
    return np.array([a for a, _ in encoding.offsets], dtype=np.int64) + start


def count_in_chunks(path: str, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, never encoding much more than a chunk at
    once unless a run without spaces is longer."""
    counted, total, end = 0, 0, min(chunk, len(text))
    left = token_starts(path, text, 0, end)
    while end < len(text):
        width, following = overlap, min(end + chunk, len(text))
        while True:
            start = max(counted, end - width)
            right = token_starts(path, text, start, following)
            common = np.intersect1d(left[left > start], right)
            stable = [m.start() for m in STABLE.finditer(text, start, end) if m.start() > start]
            shared = np.intersect1d(common, np.array(stable, dtype=np.int64))
            if len(shared) or start == counted:
                # A chunk that begins where counting stopped needs no splice.
                splice = int(shared[-1]) if len(shared) else counted
                break
            width *= 2
        total += int(((left >= counted) & (left < splice)).sum())
        counted, left, end = splice, right, following
    return total + int((left >= counted).sum())


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of every row of ``docs`` (``doc_id``, ``text``).

    Null texts have no bytes and no tokens; equal rows are counted once each;
    other columns are ignored; an empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = word_counts(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            tokens: list[int] = []
            for a, b in slices(texts):
                counts = iter(short.count([t for t in texts[a:b] if len(t) <= chunk]))
                tokens += [next(counts) if len(t) <= chunk else count_in_chunks(tokenizer_path, t, chunk) for t in texts[a:b]]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
