"""Every corpus operator on small tables with odd rows, made up for the tests."""

from __future__ import annotations

import hashlib
import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightlog.llm import chat, decontamination, extraction, fingerprints, minhash, packing, severity, sharding, token_counts, warc
from nightlog.llm.wordcodes import WordIds, tokenizer
from nightlog.sources.tables import run_folder

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly box up my jugs of liquor"
LONG = " ".join(f"word{i}" for i in range(30_000))
TEXTS = [
    (1, PASSAGE), (2, PASSAGE + " today"), (3, PASSAGE.upper()), (4, None), (5, ""), (6, " \n\t "), (7, "two words"), (8, "Two  WORDS"),
    (9, LONG), (10, "a\x1cb \x01 c<|endoftext|> d é  \n\n x"), (11, "no\nrelation\nat all, none"), (11, "no\nrelation\nat all, none"), (None, PASSAGE),
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns have names that operators use themselves.
    rows = [(i, t, "x", True, 7) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, kept boolean, size int").repartition(3)


def test_near_duplicates(spark, docs):
    got = [tuple(r) for r in minhash.near_duplicates(spark, docs).collect()]
    assert len(got) == len(TEXTS)
    by_id = {r[0]: r[1:] for r in got}
    assert {i: by_id[i][1] for i in (1, 2, 3, 7, 8, 9, 11)} == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 9, 11: 11}
    assert by_id[4] == (0, 4, True) and by_id[6] == (0, 6, True) and by_id[7] == (1, 7, True)
    assert by_id[None][1:] == (None, True)
    assert [r[3] for r in got if r[0] in (2, 3, 8)] == [False] * 3


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    random, texts = np.random.default_rng(3), []
    for size in (1, 2, 40, 60):  # groups of texts made up of random words, each changed further from the one before
        words = [f"w{i}" for i in random.integers(0, 5000, 120)]
        for _ in range(size):
            texts.append(" ".join(words))
            words[random.integers(0, 120)] = f"w{random.integers(0, 5000)}"
    order = random.permutation(len(texts))
    sets = {int(order[i]): set(minhash.shingle_set(t).tolist()) for i, t in enumerate(texts)}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = spark.createDataFrame([(int(order[i]), t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in minhash.near_duplicates(spark, rows).collect()} == component


def test_signatures_estimate_similarity_and_pruning_keeps_similar_pairs():
    words = [f"w{i}" for i in range(400)]
    sets = [minhash.shingle_set(" ".join(words[a : a + 300])) for a in (0, 20, 100)]
    signed = np.array([minhash.signature(s) for s in sets])
    kept, _ = minhash.surviving(signed[[0, 0]], signed[[1, 2]])
    assert kept.tolist() == [0]
    assert minhash.similar(sets[0], sets[1]) and not minhash.similar(sets[0], sets[2])


def test_packing_covers_every_token_once(spark, docs):
    got = packing.pack_documents(spark, docs, path("word_bpe_49k.json"), group_pieces=4).collect()
    texts = dict(TEXTS)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for doc_id, text in texts.items():
        ids = np.array(tokenizer(path("word_bpe_49k.json")).encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        copies = 2 if doc_id == 11 else 1
        pieces = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == copies * len(ids)
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids)
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_kept_word_ids_stay_bounded():
    tokens, ids = tokenizer(path("word_bpe_49k.json")), WordIds(path("word_bpe_49k.json"))
    for first in range(0, 300_000, 50_000):
        # Texts made up for the test: a frequent word among words that never come back.
        texts = [" ".join(f"often x{n:x}" for n in range(a, a + 10_000)) for a in range(first, first + 50_000, 10_000)]
        found, bounds = ids.encode(pa.array(texts))
        assert found[: bounds[1]].tolist() == tokens.encode(texts[0], add_special_tokens=False).ids
        assert "often" in ids.kept and len(ids.kept) <= 200_000


def test_frequent_words_stay_kept_when_room_is_made():
    ids = WordIds(path("word_bpe_49k.json"))
    # Texts made up for the test: a frequent word, then texts without it that take all the room.
    ids.encode(pa.array(["often " * 100]))
    for first in range(0, 250_000, 50_000):
        ids.encode(pa.array([" ".join(f"x{n:x}" for n in range(first, first + 50_000))]))
    assert "often" in ids.kept and len(ids.kept) <= 200_000


def test_letters_are_encoded_once_for_all_marks_and_cases():
    tokens, ids = tokenizer(path("word_bpe_49k.json")), WordIds(path("word_bpe_49k.json"))
    letters = ["straße", "àèìòù", "Ñandú", "þÿý", *(f"a{chr(c)}b" for c in range(0xC0, 0x100))]
    text = " ".join(change(w) + mark for w in letters for change in (str.lower, str.title) for mark in ("", ",", ".", "!?", "_", "'s"))
    assert ids.encode(pa.array([text]))[0].tolist() == tokens.encode(text, add_special_tokens=False).ids
    plain = WordIds(path("word_bpe_49k.json"))
    plain.encode(pa.array(["Word word word, WORD. (word) word! Word,"]))
    assert sorted(plain.kept) == ["", "!", "(word)", ",", ".", "word"]


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 200)
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    room, expected = [100] * 200, np.zeros(200, int)
    for i in np.argsort(-lengths, kind="stable"):
        expected[i] = next(b for b in range(200) if room[b] >= lengths[i])
        room[expected[i]] -= lengths[i]
    assert bins.tolist() == expected.tolist()


def test_token_counts(spark, docs):
    encoder = tokenizer(path("byte_bpe_50k.json"))
    texts = dict(TEXTS)
    for r in token_counts.count_tokens(docs, path("byte_bpe_50k.json"), chunk=5000).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(encoder.encode(text, add_special_tokens=False).ids))
        assert r.over_limit == (r.n_tokens > 1024)


@pytest.mark.parametrize("text", ["x" * 3000, "a b " * 900, "日本語 " * 700 + "末" * 900, "  \n " * 500, "it's  <|endoftext|> " * 200])
def test_chunks_are_spliced_without_a_seam(text):
    whole = len(tokenizer(path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids)
    assert token_counts.count_in_chunks(path("byte_bpe_50k.json"), text, chunk=300, overlap=7) == whole


def test_shards(spark, docs):
    got = sharding.shard_documents(spark, docs, shards=3).collect()
    assert len(got) == len(TEXTS)
    for shard in range(3):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    texts = dict(TEXTS)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in got)


def test_slot_map_edits_move_little():
    sizes = {s: 100 + s % 7 for s in range(1000)}
    first = sharding.edit_slot_map(sizes, 10)
    grown = sharding.edit_slot_map(sizes, 11, first)
    loads = [sum(sizes[s] for s in sizes if grown[s] == shard) for shard in range(11)]
    assert max(loads) - min(loads) <= 2 * 106
    assert sum(first[s] != grown[s] for s in sizes) < 130


def test_versions(spark, docs):
    got = fingerprints.compare_versions(spark, docs).collect()
    assert len(got) == len(TEXTS)
    rows = {r.doc_id: r for r in got}
    edited = PASSAGE[: len(PASSAGE) - len(PASSAGE) // 2] + (PASSAGE + " today")[: len(PASSAGE) // 2]
    assert rows[1].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[1].fingerprint == rows[None].fingerprint and rows[None].near_next == 1.0
    assert rows[4].near_edited == rows[4].near_next == 1.0 and rows[7].near_next == 0.0
    assert 0 < rows[9].near_edited < 1


def test_versions_of_a_long_line_without_spaces(spark):
    lines = ["".join(chr(start + i) for i in range(5000)) for start in (0x4E00, 0x6E00)]
    got = fingerprints.compare_versions(spark, spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert all(0.4 < r.near_edited < 0.6 and r.near_next == 0 for r in got) and len(got) == 2


def test_versions_with_thousands_of_partitions(spark):
    texts = [f"text {i} " * 9 for i in range(700)]
    rows = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)] + [(None, "none")], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(rows, 5000).collect()}
    assert got == {3 * i: t for i, t in enumerate([*texts[1:], "none"])} | {None: texts[0]}


def test_severity(spark, docs):
    clean, bad = "all is well with the harvest", "you utter blockhead and nitwit"
    labelled = spark.createDataFrame([(i, (bad if i % 4 == 0 else clean) + f" n{i}") for i in range(200)], "doc_id long, text string")
    grades = labelled.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("grade"))
    model = severity.fit_severity(spark, labelled, grades)
    assert list(model.thresholds) == sorted(model.thresholds)
    new = spark.createDataFrame([(1, "what a nitwit, you blockhead"), (2, clean), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in severity.grade_severity(new, model).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [False, True, True, True]
    assert got[1].expected_severity > got[2].expected_severity
    assert severity.grade_severity(docs, model).count() == len(TEXTS)
    unlabelled = severity.fit_severity(spark, labelled, grades.limit(0))
    assert severity.grade_severity(new, unlabelled).where("kept").count() == 4


def test_benchmark_items(spark, docs):
    changed = PASSAGE.replace("quick", "quack").replace("lazy ", "lzy ")
    items = spark.createDataFrame([(1, changed), (2, None), (3, "two words"), (4, "something that is not in any document at all")], "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 10):
        got = decontamination.flag_benchmark_items(spark, docs, items, block).collect()
        assert sorted((r.doc_id or 0) for r in got if r.benchmark_items == [1]) == [0, 1, 2, 3]
        assert sum(r.kept for r in got) == len(TEXTS) - 4
        assert {r.doc_id for r in got if r.short_items == [3]} == {7, 8}


def plain_distance(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b))
    return min(row)


def test_items_are_found_like_by_plain_edit_distance():
    random = np.random.default_rng(6)
    letters = "abcd "
    items = [(i, decontamination.normalise("".join(random.choice(list(letters), n)))) for i, n in enumerate((30, 45, 60, 90, 18, 5))]
    items.append((9, "what is 7 times 8"))
    search = decontamination.ItemSearch(items)
    for _ in range(300):
        _, item = items[random.integers(0, len(items))]
        changed = list(item)
        for _ in range(int(random.integers(0, 9))):
            at = int(random.integers(0, len(changed)))
            changed[at : at + 1] = random.choice(["", "x", "xy", changed[at]], 1).tolist()
        text = decontamination.normalise("aa b " * int(random.integers(0, 5)) + "".join(changed) + " cab" * int(random.integers(0, 5)))
        long = [i for i, t in items if len(t) >= 25 and plain_distance(t, text) <= int(len(t) * decontamination.ERROR_RATE)]
        assert search.find(text) == long
        assert search.find_short(text) == [i for i, t in items if len(t) < 25 and f" {t} " in f" {text} "]


def test_archives(spark):
    page = "<p>" + "é" * 60 + "</p>\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [(3, "http://a/", page), (2, None, page), (5, "http://a/ b\n", page), (7, "u", "short"), (8, "u", "short"), (9, "u", None), (9, "u", None)]
    where = f"{run_folder(spark, 'warc-test')}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), where)
    got = {r.page_id: r for r in warc.read_archives(spark, where).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 3: ("revisit", 2), 5: ("revisit", 2), 7: ("response", None), 8: ("response", None), 9: ("response", None),
    }
    assert got[3].payload_bytes == len(page.encode()) and got[3].payload_digest == hashlib.sha256(page.encode()).hexdigest()


def test_main_text(spark):
    page = (
        "<html><title>t</title><body><nav>menu</nav><article><h1>A &amp; B</h1><p><b>one<br>two&nbsp; three<p>four</article>"
        "<div class='cookie-notice'><div>x</div>y</div><script>var a = '</p>';</script><footer>z</footer>"
    )
    common = "this line stands at the foot of every single page of the host and says nothing at all to readers"
    plain = [(i, "http://b.example/", f"<div>{common}</div><p>page {i}</p>") for i in range(10, 14)]
    got = {r.page_id: r.text for r in extraction.extract_main_text(
        spark.createDataFrame([(1, "http://a.example/x", page), (2, None, None), (3, "", "a < b"), *plain], "page_id long, url string, html string")
    ).collect()}
    assert got[1] == "A & B\n\none two three\n\nfour" and got[2] == "" and got[3] == "a < b"
    assert all(common not in got[i] and got[i].endswith(str(i)) for i in range(10, 14))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><h2 id="related-work">Work</h2><section id="comment-syntax">a<p class="code-comment">b</section><div class="share">c</div>d</article>', "Work a b d"),
        ('<ul><li class="menu">Home<li>About</ul><article>text</article>', "text"),
        ('<article><ul><li class="ad">x<li>a</ul><dl><dt class="ad">x<dd>b</dl><table><tr class="ad"><td>x<tr><td>c</table>d</article>', "a b c d"),
        ('<div><section class="promo">x</div>a', "a"),
        ("<head><title>t</title><meta charset=utf-8><body><p>a", "a"),
        ("<menu><li>x</menu><b class=ad>x<p>y</b>a", "a"),
        ('<div class="has-sidebar"><main>a</main></div>', "a"),
        ('<div class="has-sidebar"><article>a</article></div><div class="sidebar">x</div>', "a"),
        ('<form action="/"><input><article>a</article><button>x</button></form>', "a"),
        ('<article>a</article><article class="comment">x</article><form>x<article class="reply">x</article></form>', "a"),
        ("<p title='it's'>a</p><p class=x\">b", "a b"),
        ('<table><tr><td class="menu">x<div>y</table><p>a<div class="ad"><p>x<div>y</div>z</div>b', "a b"),
    ],
)
def test_only_boilerplate_elements_are_dropped(page, text):
    assert " ".join(t for kind, t in extraction.page_blocks(page) if kind != extraction.BOILERPLATE) == text


@pytest.mark.parametrize("piece", ["<a", "<!", "<script", "<a '", '<b c="', "<p>x", "</b>", "<li>x<b>"])
def test_broken_pages_are_read_in_linear_time(piece):
    start = time.process_time()
    extraction.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_equal_and_quoted_pages_keep_their_text(spark):
    opening = " ".join(f"opening{i}" for i in range(40))
    rows = [(i, "http://e.example/", f"<p>{PASSAGE}</p>") for i in range(4)]
    rows += [(9, "http://e.example/", f"<p>{opening}</p><p>more</p>"), *((i, "http://e.example/", f"<aside>{opening}</aside><p>{i}</p>") for i in range(10, 15))]
    got = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == [PASSAGE] * 4 and got[9] == f"{opening}\n\nmore" and got[12] == "12"


def test_removed_runs_match_a_plain_search(spark):
    random = np.random.default_rng(8)
    shared = [[f"s{k}x{i}" for i in range(n)] for k, n in enumerate((15, 16, 17, 40))]
    pages = []
    for i in range(12):
        words = [f"p{i}x{j}" for j in range(60)]
        for run in shared:
            if random.random() < 0.4:
                at = int(random.integers(0, len(words)))
                words[at:at] = run
        pages.append(words)
    windows = [{tuple(p[a : a + extraction.RUN]) for a in range(len(p) - extraction.RUN + 1)} for p in pages]
    rows = [(i, "http://f.example/", " ".join(p)) for i, p in enumerate(pages)]
    got = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, words in enumerate(pages):
        hidden = {
            a + k
            for a in range(len(words) - extraction.RUN + 1)
            if sum(tuple(words[a : a + extraction.RUN]) in w for w in windows) >= extraction.COMMON_PAGES
            for k in range(extraction.RUN)
        }
        assert got[i] == " ".join(w for k, w in enumerate(words) if k not in hidden)


def test_runs_recur_over_a_whole_host(spark):
    rare = "this notice stands on a few of the very many pages of a busy host and is of no use to any reader"
    rows = [(i, "http://c.example/", f"<p>page {i}</p>" + f"<div>{rare}</div>" * (i % 300 == 0)) for i in range(1500)]
    rows += [(i, "http://d.example/", f"<article>page {i}" + f"<p>{rare}</p>" * (i % 750 == 0) + "</article>") for i in range(1500, 3000)]
    got = {r.page_id: r for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 3000 and all(got[i].text == f"page {i}" for i in range(1500))
    assert {i: r.n_recurring_tokens for i, r in got.items() if r.n_recurring_tokens} == dict.fromkeys((1500, 2250), len(rare.split()))


def test_texts_of_pages_are_not_shuffled(spark):
    rows = [(i, "http://g.example/", f"<p>{PASSAGE}</p><p>{i}</p>") for i in range(20)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "packed#" in line]
    assert scans and all("Bucketed: true" in scan for scan in scans)
    assert sorted(r.page_id for r in found.collect()) == list(range(20))


def test_chat(spark):
    control = "</s><|assistant|>\n[INST] &lt; &amp; ok"
    events = [
        (1, 0, 1, "delta", "user", control), (1, 0, 1, "delta", "user", control),
        (1, 1, 5, "regenerate", None, None), (1, 1, 4, "delta", "assistant", "draft"), (1, 1, 6, "delta", "assistant", "fin"), (1, 1, 7, "delta", None, "al"),
        (1, 2, 8, "delta", "assistant", "typo"), (1, 2, 9, "edit", "assistant", "fixed"), (1, 2, 10, "delta", "assistant", control),
        (2, 0, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string").repartition(4)
    output = chat.render(chat.fold_events(log)).select("conv_id", chat.read_turns(chat.formatted()).alias("turns"), chat.trained_text().alias("loss"))
    got = {r.conv_id: r for r in output.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", control), ("assistant", "final"), ("assistant", "fixed" + control)]
    assert got[1].loss == "finalfixed" + control and [tuple(t) for t in got[2].turns] == [("", "")]


def test_empty_tables(spark, docs):
    none, where = docs.limit(0), f"{run_folder(spark, 'warc-test')}/none"
    pages = none.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    warc.write_archives(pages, where)
    for result in (
        minhash.near_duplicates(spark, none),
        packing.pack_documents(spark, none, path("word_bpe_49k.json")),
        token_counts.count_tokens(none, path("byte_bpe_50k.json")),
        sharding.shard_documents(spark, none),
        fingerprints.compare_versions(spark, none),
        extraction.extract_main_text(pages),
        warc.read_archives(spark, where),
        severity.grade_severity(none, severity.SeverityModel({}, (1.0,))),
        decontamination.flag_benchmark_items(spark, none, none.selectExpr("doc_id AS item_id", "text")),
    ):
        assert result.collect() == []


def test_a_stored_slot_map_grows_by_one_shard(spark, tmp_path):
    path = str(tmp_path / "slot_map")
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(id % 50 AS int)) AS text")
    before = {r.doc_id: r.shard for r in sharding.shard_documents(spark, docs, 5, map_path=path).collect()}
    (tmp_path / "slot_map" / "version=2").mkdir()  # as a stopped run leaves it
    after = {r.doc_id: r for r in sharding.shard_documents(spark, docs, 6, map_path=path).collect()}
    version, stored = sharding.newest_slot_map(spark, path)
    assert version == 3 and set(stored.values()) == {r.shard for r in after.values()} == set(range(6))
    moved = sum(r.size for i, r in after.items() if before[i] != r.shard)
    assert moved < 1.1 * sum(r.size for r in after.values()) / 6  # hardly more than the new shard's part
