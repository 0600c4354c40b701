"""Finding benchmark items in documents, also with small changes.

An item that occurs in a text with at most k edits, cut into k + 1 pieces, has
one piece there unchanged. All pieces of all items are searched at once; around
each hit the item's edit distance to the text is computed bit-parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder

#: Edits allowed, as a share of the item's characters.
ERROR_RATE = 0.07
#: Shorter items (normalised characters) are only found unchanged, as whole words. They
#: may stand in a text by chance, so they are reported apart.
LEAST_CHARS = 25
#: Characters of items searched in one pass over the documents.
BLOCK_CHARS = 16_000_000
FOUND = "_items_found_in_text"
OTHER = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower-case words with one space between them."""
    return OTHER.sub(" ", (text or "").lower()).strip()


def within_distance(item: str, masks: dict[str, int], text: str, most: int) -> bool:
    """Whether some part of ``text`` is at most ``most`` edits from ``item``
    (Myers' bit-parallel algorithm). ``masks`` has the positions of each
    character in the item as bits."""
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = every, 0, len(item)
    for char in text:
        equal = masks.get(char, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (every & ~(horizontal | plus))
        down = plus & horizontal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance <= most:
                return True
        up, down = (up << 1) & every, (down << 1) & every
        plus, minus = down | (every & ~(vertical | up)), up & vertical
    return distance <= most


class ItemSearch:
    """Finds items, given as (id, normalised text), in texts."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float = ERROR_RATE):
        self.items, pieces = [], {}
        self.short = ahocorasick.Automaton()
        for item_id, text in items:
            if len(text) < LEAST_CHARS:
                self.short.add_word(f" {text} ", [*self.short.get(f" {text} ", []), item_id])
                continue
            most = int(len(text) * error_rate)
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = [j * len(text) // (most + 1) for j in range(most + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item_id, text, masks, most))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()
        self.short.make_automaton()

    def find_short(self, text: str) -> list[int | None]:
        """Ids of the short items that stand in the normalised ``text`` as whole words."""
        found = {id(ids): ids for _, ids in self.short.iter(f" {text} ")} if len(self.short) else {}
        return sorted((i for ids in found.values() for i in ids), key=lambda i: (i is not None, i))

    def find(self, text: str) -> list[int | None]:
        """Ids of the longer items that occur in the normalised ``text``."""
        if not len(self.automaton):
            return []
        found, tried = set(), set()
        for last, places in self.automaton.iter(text):
            for number, end in places:
                start = last + 1 - end
                if number in found or (number, start) in tried:
                    continue
                tried.add((number, start))
                _, item, masks, most = self.items[number]
                if text.startswith(item, max(0, start)) or within_distance(
                    item, masks, text[max(0, start - most) : max(0, start + len(item) + most)], most
                ):
                    found.add(number)
        return [self.items[n][0] for n in sorted(found)]


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int | None, str]]]:
    """The items, normalised, in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = normalise(text)
        if text:
            block.append((item_id, text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _found_items(block: list[tuple[int | None, str]]) -> Column:
    @F.pandas_udf("benchmark_items array<long>, short_items array<long>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = ItemSearch(block)
        for batch in texts:
            normal = [normalise(t) for t in batch]
            columns = {"benchmark_items": map(search.find, normal), "short_items": map(search.find_short, normal)}
            yield pd.DataFrame({name: pd.Series(list(found), dtype=object) for name, found in columns.items()})

    return find("text")


def flag_benchmark_items(spark: SparkSession, docs: DataFrame, items: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All columns of ``docs`` plus ``benchmark_items``, the ids of the items
    (``item_id``, ``text``) found in each text, ``kept``: whether there are none, and
    ``short_items``, those of short items, which don't count for ``kept``.

    Every row is searched by itself, repeated ones alike. Null and empty texts
    hold nothing; null and empty items are in no text; equal items are all
    reported. Input columns with these names are replaced. A benchmark larger
    than a block takes one pass over the documents for each.
    """
    names = ["benchmark_items", "short_items"]
    none = F.array().cast("array<long>")
    flagged = docs.withColumns(dict.fromkeys(names, none))
    for i, block in enumerate(item_blocks(items, block_chars)):
        if i:
            flagged = materialize(flagged, f"{run_folder(spark, 'decontamination')}/pass")
        found = flagged.withColumn(FOUND, _found_items(block))
        flagged = found.withColumns({n: F.concat(n, f"{FOUND}.{n}") if i else F.col(f"{FOUND}.{n}") for n in names}).drop(FOUND)
    return flagged.withColumn("kept", F.size("benchmark_items") == 0)
