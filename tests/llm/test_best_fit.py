"""Best-fit packing, against a plain packing piece by piece and the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from nightlog.llm import best_fit
from nightlog.llm.wordcodes import tokenizer


def plain_packing(lengths: list[int], capacity: int) -> int:
    """Number of bins when every piece is placed by itself."""
    rooms: list[int] = []
    large = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    while large:
        room = capacity - large.pop(0)
        partner = next((n for n in large if n <= room), 0)
        if partner:
            large.remove(partner)
        rooms.append(room - partner)
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        at = min(fitting, key=rooms.__getitem__) if fitting else len(rooms)
        rooms += [capacity] * (at == len(rooms))
        rooms[at] -= n
    return len(rooms)


@pytest.mark.parametrize("seed", range(40))
def test_the_plan_packs_like_single_pieces(seed):
    random = np.random.default_rng(seed)
    capacity = int(random.integers(3, 60))
    lengths = random.integers(1, capacity + 1, int(random.integers(1, 400)))
    if seed % 2:  # mostly short pieces, many alike
        lengths = np.minimum(lengths, random.integers(1, capacity + 1, len(lengths)) // 3 + 1)
    counts = Counter(lengths.tolist())
    plan = best_fit.PackingPlan(counts, capacity)
    bins: dict[int, list[tuple[int, int]]] = {}
    for length, number in counts.items():
        for b, offset in zip(*plan.find(length, np.arange(number))):
            bins.setdefault(int(b), []).append((int(offset), length))
    for pieces in bins.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert sum(3 * n > capacity for _, n in pieces) <= 2
    assert len(bins) == plan.bins == plain_packing(lengths.tolist(), capacity)


def test_every_token_is_packed_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: None, 2: "", 3: "a b <|endoftext|> c's É", 4: "word " * 5000, 5: "b" * 300, 6: "one two", 7: "x " * 2047, 8: "x " * 2048}
    rows = [(i, t, 1) for i, t in texts.items()] + [(6, texts[6], 2)] * 3  # repeated rows, and a column with a clashing name
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    packed = best_fit.pack_best_fit(spark, docs, path, group_pieces=4)
    got = packed.collect()
    assert packed.count() == packed.select("doc_id").count() == len(got)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer(path).encode(text or "", add_special_tokens=False).ids, best_fit.END_ID], "<u4")
        pieces = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids) * (4 if doc_id == 6 else 1)
        for r in pieces:
            assert r.start == 2048 * r.piece and r.length == min(2048, len(ids) - r.start)
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert best_fit.pack_best_fit(spark, docs.limit(0), path).collect() == []
