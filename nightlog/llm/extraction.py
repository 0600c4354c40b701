"""Main text of web pages, with boilerplate found by what a host repeats.

Where a page marks its article, markup tells it from menus, adverts and notices.
Long runs of tokens that recur on other pages are found over the whole host, by
counting the pages of each window of tokens. Where no article is marked, such runs
are removed as boilerplate and only unique runs are kept; within a marked article
they are kept and counted, as articles quote each other and adverts repeat their
headings.

Most windows are on one page only. To leave these out early, each window is first
represented by the least hash of the shorter windows in it, which neighbours mostly
share: a window can only recur if its least hash does.

Texts are stored once, many pages to a row and bucketed by row, so that what is found
about their windows is joined to them without shuffling the texts.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlog.llm.bitmaps import hash_filter, may_hold
from nightlog.llm.wordcodes import slices
from nightlog.sinks.files import materialize_bucketed
from nightlog.sources.tables import run_folder

#: Tokens from which a repeated run counts as long, a power of two.
RUN = 16
#: Pages without a marked article: a run on so many pages is boilerplate.
COMMON_PAGES = 3
#: Characters of html whose pages are stored in one row: texts compress better together.
TOGETHER = 4_000_000

# Possessive quantifiers and the end of the page as the last resort keep broken markup linear.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe|select)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?:\b(class|id|role)\s*=\s*)(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main nav ol p pre section summary table tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACING = frozenset("br td th".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head header menu nav".split())
#: Words in class, id and role that name parts of a page other than its article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright dialog disqus footer form gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice notices notification pager pagination popup promo promotion related reply respond search share sharing"
    " sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLES = frozenset(("article", "main"))
#: Words in a name that says what a layout has, such as has-sidebar, and not what the element is.
LAYOUT_WORDS = frozenset("has no with without".split())
#: Names of article elements that are no main text.
OTHER_ARTICLES = frozenset("ad advert advertisement comment reply respond sponsored".split())
#: Elements whose ids name a part of the page; those of headings, sections and items are targets of links.
NAMED_BY_ID = frozenset("div form ol table ul".split())
_LISTS, _CELLS = frozenset("dl menu ol table ul".split()), frozenset("caption td th".split())
_ROWS, _GROUPS = _CELLS | {"tr"}, _CELLS | {"tbody", "tfoot", "thead", "tr"}
_TABLE, _PARAGRAPH = frozenset(("table",)), frozenset(("p",))
#: Elements that can hold blocks.
CONTAINERS = BLOCKS | _CELLS | BOILERPLATE_TAGS
#: For elements that may lack an end tag: what ends where they begin, and the elements in which that is looked for.
ENDED_BY = {
    "li": (frozenset(("li",)), _LISTS),
    **dict.fromkeys(("dd", "dt"), (frozenset(("dd", "dt")), _LISTS)),
    **dict.fromkeys(("td", "th"), (_CELLS, _TABLE)),
    "tr": (_ROWS, _TABLE),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (_GROUPS, _TABLE)),
}
ARTICLE, PLAIN, BOILERPLATE = 0, 1, 2


def _named_boilerplate(tag: str, attributes: str, article: bool) -> bool:
    """Whether the element's names are those of boilerplate: outside an article any
    word in them, in an article only whole names, and a header holds its heading."""
    found = [(a or b or c).lower() for name, a, b, c in NAMES.findall(attributes) if name.lower() != "id" or tag in NAMED_BY_ID]
    if tag == "article":
        return not OTHER_ARTICLES.isdisjoint(name for value in found for name in value.split())
    if article:
        return not (BOILERPLATE_NAMES - {"header"}).isdisjoint(name for value in found for name in value.split())
    names = (re.split(r"[^a-z0-9]+", name) for value in found for name in value.split())
    return not BOILERPLATE_NAMES.isdisjoint(word for words in names if LAYOUT_WORDS.isdisjoint(words) for word in words)


def page_blocks(page: str | None) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each with what its markup says:
    ``ARTICLE``, ``PLAIN`` (outside any article) or ``BOILERPLATE``.

    Elements end as in HTML: with their end tag, with their parent, or where a
    sibling begins that leaves no place for them.
    """
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    opened: list[str] = []
    article = 0  # open article elements
    skipped: int | None = None  # place in ``opened`` of the element that is boilerplate

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((PLAIN if skipped is None and not article else ARTICLE if skipped is None else BOILERPLATE, text))
        parts.clear()

    def end_elements(first: int) -> None:
        nonlocal article, skipped
        if skipped is not None and first <= skipped:
            end_block()
            skipped = None
        article -= sum(tag in ARTICLES for tag in opened[first:])
        del opened[first:]

    def end_latest(tags: frozenset[str], within: frozenset[str]) -> None:
        """End the outermost of ``tags`` that is open in the nearest element of ``within``."""
        first = None
        for place in range(len(opened) - 1, -1, -1):
            if opened[place] in tags:
                first = place
            elif opened[place] in within:
                break
        if first is not None:
            end_elements(first)

    for match in MARKUP.finditer(page or ""):
        _, closing, tag, attributes, text = match.groups()
        if text:
            if opened and opened[-1] == "head" and not text.isspace():
                end_elements(len(opened) - 1)
            parts.append(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_block()
        elif tag in SPACING:
            parts.append(" ")
        if tag in EMPTY or attributes.endswith("/") or tag in ("html", "body"):
            if tag == "body" and opened and opened[-1] == "head":
                end_elements(len(opened) - 1)
            continue
        if closing:
            # Blocks end what is open in them; other elements end no block, unless they are what is skipped.
            within = _TABLE if tag in _GROUPS or tag == "table" else _CELLS if tag in CONTAINERS else CONTAINERS
            place = len(opened) - 1
            while place >= 0 and opened[place] != tag and opened[place] not in within:
                place -= 1
            if place >= 0 and opened[place] == tag:
                end_elements(place)
            elif skipped is not None and opened[skipped] == tag and within is CONTAINERS:
                end_elements(skipped)
            continue
        if opened and opened[-1] == "head":
            end_elements(len(opened) - 1)
        if tag in BLOCKS:
            end_latest(_PARAGRAPH, CONTAINERS)
        if tag in ENDED_BY:
            end_latest(*ENDED_BY[tag])
        if skipped is None:
            marked = tag in BOILERPLATE_TAGS and not (tag == "header" and article)
            if marked or (attributes and tag != "main" and _named_boilerplate(tag, attributes, article > 0)):
                end_block()
                skipped = len(opened)
        elif tag == "main" or (tag == "article" and opened[skipped] == "form" and not _named_boilerplate(tag, attributes, False)):
            skipped = None  # what holds the main part is the page's layout, whatever its name
        opened.append(tag)
        article += tag in ARTICLES
    end_block()
    if any(kind == ARTICLE for kind, _ in blocks):
        blocks = [(BOILERPLATE if kind == PLAIN else kind, text) for kind, text in blocks]
    return blocks


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def windows(host: int, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``RUN`` tokens of a page's blocks, and for each the
    least hash of the windows of half the size in it; equal on all pages of a host."""
    words = " ".join(texts).split(" ")
    if len(words) < RUN:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    hashes, width = pd.util.hash_array(np.array(words, dtype=object), categorize=False) + np.uint64(host % (1 << 64)), 1
    while width < RUN:
        half = hashes
        hashes, width = _mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]), width * 2
    least, covered = half, 1
    while covered <= RUN // 2:
        step = min(covered, RUN // 2 + 1 - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    return hashes.view(np.int64), least.view(np.int64)


def pack_pages(pages: list[str]) -> tuple[int, bytes]:
    """Pages written by ``_written``, compressed together, and their size before."""
    text = "\r".join(pages).encode()
    return len(text), pa.Codec("zstd", 6).compress(text, asbytes=True)


def unpack_pages(size: int, packed: bytes) -> list[list[tuple[int, str]]]:
    """The blocks of the pages packed by ``pack_pages``."""
    pages = pa.Codec("zstd").decompress(packed, size, asbytes=True).decode().split("\r")
    return [[(int(block[0]), block[1:]) for block in page.split("\n")] if page else [] for page in pages]


def _written(blocks: list[tuple[int, str]]) -> str:
    """A page's blocks as lines that begin with their kind; blocks hold no line breaks."""
    return "\n".join(f"{kind}{text}" for kind, text in blocks)


def _digest(host: int, page: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{host}\n{page}".encode(), digest_size=8).digest(), "little", signed=True)


def _lists(values: pa.Array) -> pa.Array:
    """One list of all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _parsed(pages: DataFrame) -> DataFrame:
    """All pages, parsed, with those of about ``TOGETHER`` characters in one row. Its
    ``batch`` is the number of its first page; the lists have an entry for each page."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            htmls = rows.column(4).to_pylist()
            for a, b in slices(htmls, TOGETHER):
                found = [_written(page_blocks(h)) for h in htmls[a:b]]
                hosts = rows.column(3)[a:b]
                digests = pa.array(map(_digest, hosts.to_pylist(), found), pa.int64())
                size, packed = pack_pages(found)
                lists = [_lists(values) for values in (rows.column(1)[a:b], rows.column(2)[a:b], hosts, digests)]
                yield pa.record_batch(
                    [rows.column(0)[a : a + 1], *lists, pa.array([size], pa.int64()), pa.array([packed], pa.binary())],
                    names=["batch", "page_ids", "urls", "hosts", "digests", "size", "packed"],
                )

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url", F.xxhash64(host).alias("host"), "html")
    lists = "page_ids array<long>, urls array<string>, hosts array<long>, digests array<long>"
    return rows.mapInArrow(parse, f"batch long, {lists}, size long, packed binary")


def _page_windows(hosts: list[int], pages: list[list[tuple[int, str]]]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [windows(host, [text for _, text in page]) for host, page in zip(hosts, pages)]


def _recurring_filter(marked: DataFrame) -> np.ndarray:
    """Bits that are set for all least hashes found on several pages.

    Hashes are shuffled as lists, 42 bits of each: 10 choose the list, 32 are in it.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for hosts, size, packed, firsts in zip(*(c.to_pylist() for c in rows.columns)):
                pages = unpack_pages(size, packed)
                found = _page_windows([hosts[i] for i in firsts or ()], [pages[i] for i in firsts or ()])
                if not any(len(least) for _, least in found):
                    continue
                least, on_pages = np.unique(np.concatenate([np.unique(least) for _, least in found]), return_counts=True)
                least = np.repeat(least, np.minimum(on_pages, 2))  # twice is enough to recur
                part = (least >> 32) & 1023
                order = np.argsort(part, kind="stable")
                parts, starts = np.unique(part[order], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(part)), pa.int32()), pa.array(least[order].astype(np.int32)))
                yield pa.record_batch([pa.array(parts, pa.int32()), lists], names=["part", "least"])

    found = marked.select("hosts", "size", "packed", "firsts").mapInArrow(hashes, "part int, least array<int>")
    each = found.repartition("part").select("part", F.explode("least").alias("least"))
    counted = each.groupBy("part", "least").agg(F.count(F.lit(1)).alias("pages"))
    return hash_filter(counted.where("pages > 1"), F.col("least").cast("long"))


def _count_windows(keys: np.ndarray, pages: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct ``keys``, and for each the number of pages that have it, its least
    kind there and the number of pages that have it in plain text. Only pages that are
    ``first`` of their copies count."""
    order = np.lexsort((pages, keys))
    keys, pages, kinds = keys[order], pages[order], kinds[order]
    of_page = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (pages[1:] != pages[:-1])))
    counts = first[pages[of_page]]
    least = np.where(counts, np.minimum.reduceat(kinds, of_page), BOILERPLATE)
    plain = counts & np.logical_or.reduceat(kinds == PLAIN, of_page)
    keys = keys[of_page]
    of_key = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[of_key], np.add.reduceat(counts.astype(np.int64), of_key), np.minimum.reduceat(least, of_key), np.add.reduceat(plain.astype(np.int64), of_key)


def repeated_runs(parsed: DataFrame) -> DataFrame:
    """For each ``batch`` with windows that several pages of a host have, their hashes
    (``repeated``) and those of them that are boilerplate (``common``).

    A window is boilerplate if ``COMMON_PAGES`` pages have it in text that their markup
    doesn't tell apart, and none in an article. Pages with equal blocks count as one.
    """
    pages = parsed.select("batch", F.posexplode("digests").alias("place", "digest"))
    # Batches are numbered by their first page, so the first page of all copies is in the first batch.
    firsts = pages.groupBy("digest").agg(F.min("batch").alias("batch"), F.min(F.col("batch") + F.col("place")).alias("row"))
    firsts = firsts.groupBy("batch").agg(F.collect_list((F.col("row") - F.col("batch")).cast("int")).alias("firsts"))
    marked = parsed.join(firsts.hint("shuffle_hash"), "batch", "left")
    recurring = _recurring_filter(marked)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch, hosts, size, packed, firsts in zip(*(c.to_pylist() for c in rows.columns)):
                pages = unpack_pages(size, packed)
                found = []
                for i, (page, (keys, least)) in enumerate(zip(pages, _page_windows(hosts, pages))):
                    hits = np.flatnonzero(may_hold(recurring, least))
                    if len(hits):
                        kinds = np.repeat([kind for kind, _ in page], [text.count(" ") + 1 for _, text in page])
                        found.append((keys[hits], np.full(len(hits), i), kinds[hits]))
                if found:
                    first = np.zeros(len(pages), dtype=bool)
                    first[firsts or []] = True
                    counted = _count_windows(*(np.concatenate(c) for c in zip(*found)), first)
                    columns = [np.full(len(counted[0]), batch), *counted]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["batch", "key", "pages", "least_kind", "plain"])

    found = marked.select("batch", "hosts", "size", "packed", "firsts").mapInArrow(candidates, "batch long, key long, pages long, least_kind long, plain long")
    # A window has one row for each batch, so a busy host's common runs don't pile up.
    everywhere = Window.partitionBy("key")
    common = (F.min("least_kind").over(everywhere) != ARTICLE) & (F.sum("plain").over(everywhere) >= COMMON_PAGES)
    runs = found.select("batch", "key", F.sum("pages").over(everywhere).alias("pages"), common.alias("is_common")).where("pages > 1")
    return runs.groupBy("batch").agg(F.collect_list("key").alias("repeated"), F.collect_list(F.when(F.col("is_common"), F.col("key"))).alias("common"))


def _covered(hits: np.ndarray, tokens: int) -> np.ndarray:
    """Which tokens lie in a window that is hit."""
    edges = np.zeros(tokens + 1, dtype=np.int64)
    starts = np.flatnonzero(hits)
    edges[starts] += 1
    edges[starts + RUN] -= 1
    return np.cumsum(edges[:-1]) > 0


def main_text(blocks: list[tuple[int, str]], repeated: np.ndarray, common: np.ndarray) -> tuple[str, int]:
    """The main text of a page, and the number of its tokens that recur in long runs
    on other pages, from which of its windows are ``repeated`` and ``common``."""
    lengths = [text.count(" ") + 1 for _, text in blocks]
    recurs, hidden = (_covered(hits, sum(lengths)) for hits in (repeated, common))
    kept, recurring, start = [], 0, 0
    for (kind, text), length in zip(blocks, lengths):
        own = slice(start, start + length)
        start += length
        if kind == PLAIN and hidden[own].any():
            text = " ".join(w for w, h in zip(text.split(" "), hidden[own]) if not h)
        if kind != BOILERPLATE and text:
            kept.append(text)
            recurring += int((recurs[own] & ~hidden[own]).sum() if kind == PLAIN else recurs[own].sum())
    return "\n\n".join(kept), recurring


def main_texts(hosts: list[int], pages: list[list[tuple[int, str]]], repeated: list[int] | None, common: list[int] | None) -> list[tuple[str, int]]:
    """``main_text`` of each of the pages, from the hashes of recurring windows."""
    keys = [keys for keys, _ in _page_windows(hosts, pages)] if repeated else [np.zeros(0, dtype=np.int64)] * len(pages)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    hits = (np.split(np.isin(np.concatenate(keys), np.array(wanted or [], dtype=np.int64)), ends) for wanted in (repeated, common))
    return [main_text(*page) for page in zip(pages, *hits)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` and ``n_recurring_tokens`` of
    every row of ``pages`` (``page_id``, ``url``, ``html``). Blocks are separated
    by an empty line; recurring tokens are those in long runs that other pages of
    the host have, too.

    Null and empty html gives an empty text. Pages without a url or host are
    compared with each other. Repeated rows are pages of their own; other columns
    are ignored; an empty table gives an empty result.
    """
    folder = run_folder(pages.sparkSession, "extraction")
    parsed = materialize_bucketed(_parsed(pages), f"{folder}/parsed", "batch")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i, (hosts, size, packed, repeated, common) in enumerate(zip(*(c.to_pylist() for c in rows.columns[2:]))):
                texts, recurring = zip(*main_texts(hosts, unpack_pages(size, packed), repeated, common))
                columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()), pa.array(recurring, pa.int64())]
                yield pa.record_batch([rows.column(0)[i].values, rows.column(1)[i].values, *columns], names=["page_id", "url", "text", "n_chars", "n_recurring_tokens"])

    together = parsed.join(repeated_runs(parsed).hint("shuffle_hash"), "batch", "left")
    together = together.select("page_ids", "urls", "hosts", "size", "packed", "repeated", "common")
    return together.mapInArrow(extract, "page_id long, url string, text string, n_chars long, n_recurring_tokens long")
