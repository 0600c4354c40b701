"""Packing token sequences by matching large pieces and fitting small ones best.

At most two pieces of more than a third of a sequence fit in one. They are matched
greedily, the longest first, each with the longest partner that fits: no other
matching needs fewer sequences. Smaller pieces go, the longest first, where they
leave the least room.

Pieces of one length are interchangeable, so all pieces are packed together from
the number of pieces of each length. This plan has a bounded size, however many
pieces there are; every piece finds its place by its number among those of its length.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlog.llm.packing import token_pieces
from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder

CAPACITY = 2048
END_ID = 0
#: Mean number of pieces whose places one task looks up at a time.
GROUP_PIECES = 50_000

PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Place(NamedTuple):
    """Where a run of pieces of one length goes, ``per_bin`` pieces to a bin."""

    first_piece: int
    first_bin: int
    per_bin: int
    offset: int


class PackingPlan:
    """Bins of ``capacity`` for ``counts[length]`` pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.bins = capacity, 0
        self.places: dict[int, list[Place]] = defaultdict(list)
        self._left = dict(counts)
        self._placed: dict[int, int] = defaultdict(int)
        #: Runs of bins (first, number) by the room left in each; ``_rooms`` has the sizes in order.
        self._open: dict[int, list[tuple[int, int]]] = {}
        self._rooms: list[int] = []
        large = sorted(n for n in counts if 3 * n > capacity)
        while large:
            self._match(large)
        for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
            self._fit(length)

    def _put(self, length: int, number: int, first_bin: int, per_bin: int, room: int) -> None:
        self.places[length].append(Place(self._placed[length], first_bin, per_bin, self.capacity - room))
        self._placed[length] += number
        self._left[length] -= number

    def _keep_open(self, room: int, first_bin: int, number: int) -> None:
        if room and number:
            if room not in self._open:
                bisect.insort(self._rooms, room)
                self._open[room] = []
            self._open[room].append((first_bin, number))

    def _new_bins(self, number: int) -> int:
        self.bins += number
        return self.bins - number

    def _match(self, large: list[int]) -> None:
        """Give the longest pieces left the longest partners that fit."""
        length = large[-1]
        number = self._left[length]
        fitting = bisect.bisect_right(large, self.capacity - length)
        if fitting == len(large) and number == 1:
            fitting -= 1  # it can't be its own partner
        if not fitting:
            first = self._new_bins(number)
            self._put(length, number, first, 1, self.capacity)
            self._keep_open(self.capacity - length, first, number)
        elif fitting == len(large):
            first = self._new_bins(number // 2)
            self._put(length, number // 2 * 2, first, 2, self.capacity)
            self._keep_open(self.capacity - 2 * length, first, number // 2)
        else:
            partner = large[fitting - 1]
            self._pair(length, partner, min(number, self._left[partner]))
        large[:] = [n for n in large if self._left[n]]

    def _pair(self, length: int, partner: int, number: int) -> None:
        first = self._new_bins(number)
        self._put(length, number, first, 1, self.capacity)
        self._put(partner, number, first, 1, self.capacity - length)
        self._keep_open(self.capacity - length - partner, first, number)

    def _fit(self, length: int) -> None:
        """Put each piece where it leaves the least room, or in a new bin."""
        while self._left[length]:
            at = bisect.bisect_left(self._rooms, length)
            if at == len(self._rooms):
                room, number = self.capacity, math.ceil(self._left[length] / (self.capacity // length))
                first = self._new_bins(number)
            else:
                room = self._rooms[at]
                first, number = self._open[room].pop()
                if not self._open[room]:
                    del self._open[room], self._rooms[at]
            per_bin = room // length
            full = min(number, self._left[length] // per_bin)
            if full:
                self._put(length, full * per_bin, first, per_bin, room)
                self._keep_open(room - per_bin * length, first, full)
            if full < number:
                rest = self._left[length]
                if rest:
                    self._put(length, rest, first + full, rest, room)
                    self._keep_open(room - rest * length, first + full, 1)
                self._keep_open(room, first + full + bool(rest), number - full - bool(rest))

    def find(self, length: int, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bin, offset in the bin) of the pieces with these numbers, from 0, among those of ``length``."""
        first_piece, first_bin, per_bin, offset = np.array(self.places[length], np.int64).T
        at = np.searchsorted(first_piece, pieces, side="right") - 1
        bins, position = np.divmod(pieces - first_piece[at], per_bin[at])
        return first_bin[at] + bins, offset[at] + position * length


def pack_best_fit(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into few sequences of at most
    ``capacity`` ids. Only longer documents are cut. One row per piece, with its
    number in its document, its ``sequence_id`` and its ``offset`` there.

    Null texts are empty and still take their end id; equal rows are packed once
    each; other columns are ignored; an empty table gives an empty result.
    """
    # A piece's deal is drawn once and stored, so that equal rows are spread too.
    drawn = token_pieces(docs, tokenizer_path, capacity, end_id).withColumn("deal", F.xxhash64(F.monotonically_increasing_id()))
    pieces = materialize(drawn, f"{run_folder(spark, 'best-fit')}/pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = PackingPlan(counts, capacity)
    groups = max(1, math.ceil(sum(counts.values()) / group_pieces))
    dealt = pieces.withColumn("packing_group", F.pmod("deal", F.lit(groups)))
    before = Window.partitionBy("length").orderBy("packing_group").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        dealt.groupBy("length", "packing_group")
        .agg(F.count("*").alias("n"))
        # New names: Spark mixes up the columns of two cogrouped tables that come from the same one.
        .select(F.col("length").alias("of_length"), F.col("packing_group").alias("in_group"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )

    def place(part: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        first = dict(zip(earlier["of_length"], earlier["earlier"]))
        sequences, offsets = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
        for length, rows in part.groupby("length").indices.items():
            sequences[rows], offsets[rows] = plan.find(length, first[length] + np.arange(len(rows)))
        part["sequence_id"], part["offset"] = sequences, offsets
        part["piece"] = part["start"] // capacity
        return part[[c.split()[0] for c in PLACED.split(", ")]]

    return dealt.groupBy("packing_group").cogroup(numbered.groupBy("in_group")).applyInPandas(place, PLACED)

