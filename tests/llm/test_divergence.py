"""The audit of sources, against a plain version text by text."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from nightlog.llm import divergence


def plain_audit(rows: list[tuple]) -> set[tuple]:
    rows = [tuple(v or "" for v in r[:3]) for r in rows]
    found = set()
    for lang in {r[0] for r in rows}:
        groups: dict[str, Counter] = {}
        held: Counter = Counter()
        for _, source, text in (r for r in rows if r[0] == lang):
            terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
            groups.setdefault(source, Counter()).update(terms)
            held.update(set(terms))
        kept = [t for t in held if held[t] >= 3]

        def p(counts, t):
            return 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept))

        whole = sum(groups.values(), Counter())
        for source, counts in groups.items():
            parts = {
                "pair": {o: sum((p(counts, t) - p(c, t)) ** 2 // p(c, t) for t in kept) for o, c in groups.items() if o != source},
                "term": {t: (p(counts, t) - p(whole, t)) ** 2 // p(whole, t) for t in kept if counts[t] and p(counts, t) > p(whole, t)},
            }
            for part, values in parts.items():
                ranked = sorted(values, key=lambda i: (-values[i], i.encode()))
                found |= {(lang, source, part, i, values[i], r) for r, i in enumerate(ranked[: 200 if part == "term" else None], 1)}
    return found


@pytest.mark.parametrize("shard_rows", [divergence.SHARD_ROWS, 40])
def test_sources_compare_like_a_plain_count(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(divergence, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 60)
    random = np.random.default_rng(2)
    words = ["Ähre", "ähre", "b", "B", "don't", "x\x00y", "日本", "é", "(end)", "12", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500))]
    rows = []
    for i in range(300):
        some = np.minimum(random.zipf(1.4, int(random.integers(0, 60))), len(words)) - 1
        rows.append((["en", "de"][i % 2], f"s{i % 7 * (i % 3 > 0)}", " ".join(words[j] for j in some), 5))
    rows += [("fr", "one", "too few", 1), ("fr", "two", None, 1), (None, None, "a a a", 1), (None, "", "a", 1), ("", "z", "A", 1), ("it", "only", "", 1)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, shard int").repartition(5)
    got = [tuple(r) for r in divergence.audit_sources(spark, docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows)
    assert divergence.audit_sources(spark, docs.limit(0)).collect() == []


def test_probabilities_are_exact_for_large_counts():
    counts, total = [0, 1, 8 * 10**15, 123_456_789_012_345], 9 * 10**15
    assert divergence.probability(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]
