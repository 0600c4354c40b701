"""Encoding white-space separated text with a tokenizer, each distinct word once.

Tokenizers split text into words before they merge characters, so a word between
white space gets the same ids wherever it stands. A worker therefore keeps the
codes of words it has seen and runs the tokenizer on new ones only.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose token counts a worker keeps; beyond this the memory is cleared and refilled.
KEPT_WORDS = 1_000_000
#: Words whose ids a worker keeps; beyond this only the more frequent half stays.
KEPT_IDS = 200_000
#: Longer words are encoded each time, not kept.
LONGEST_KEPT = 100
#: New words that are encoded in one call.
JOINED_WORDS = 10_000
#: White space to Python, but not to the tokenizers' patterns.
SEPARATORS = re.compile("[\x1c-\x1f]")
MARK = "\x01"
#: Letters, then marks other than the apostrophe: the tokenizer lower-cases such a
#: word and splits it between the two.
LATIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
#: A lower-case half of a ``LATIN_WORD``.
LATIN_HALF = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")


@functools.cache
def tokenizer(path: str):
    """The tokenizer of a ``.json`` file, loaded once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


@functools.cache
def latin_tokenizer(path: str):
    """The tokenizer of ``path`` for each ``LATIN_HALF`` as ``byte_letters`` writes it, without the
    steps that change nothing in it: finding special tokens, normalising, and splitting by pattern."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    plain = Tokenizer.from_str(tokenizer(path).to_str())
    plain.normalizer = normalizers.Sequence([])
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return plain


@functools.cache
def byte_names() -> list[tuple[str, str]]:
    """The lower-case Latin letters, and the mark, whose bytes byte-level tokenizers don't
    write as Latin-1: as they are in Latin-1, and as the tokenizers write them."""
    from tokenizers import pre_tokenizers

    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    names = [(c.encode().decode("latin-1"), level.pre_tokenize_str(c)[0][0]) for c in [MARK, *map(chr, range(0xDF, 0x100))]]
    return [(plain, name) for plain, name in names if plain != name]


def byte_letters(text: str) -> str:
    """``text``, of ``LATIN_HALF``s, spaces and marks, with each byte as the letter that
    byte-level tokenizers write for it, but for the spaces."""
    text = text.encode().decode("latin-1")
    for plain, name in byte_names():
        text = text.replace(plain, name)
    return text


def encode(path: str, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]


def gather(ids: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``ids[bounds[i]:bounds[i + 1]]`` for each ``i`` of ``order`` in a row, and their bounds there."""
    starts, lengths = bounds[order], np.diff(bounds)[order]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    # Position p of the output lies in some run; it takes the id as far into that run.
    shift = np.repeat(starts - ends[:-1], lengths)
    shift += np.arange(len(shift))
    return ids[shift], ends


class WordIds:
    """Ids of whole texts for tokenizers that drop white space.

    Arrow splits the texts and numbers their distinct words, and NumPy puts the
    ids together, so that Python handles distinct words only. Most words are letters
    with marks after them. Their halves are encoded apart, as the same letters come
    with many marks and in both cases.
    """

    def __init__(self, path: str):
        self.path = path
        self.latin = latin_tokenizer(path)
        (self.mark,) = encode(path, [MARK])[0]
        #: The place of each kept word; its ids are ``ids[bounds[place]:bounds[place + 1]]``.
        self.kept: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        #: How often each kept word was met, halved whenever room is made.
        self.met = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last ends)."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        order, distinct = words.indices.to_numpy(), words.dictionary
        halves = pc.extract_regex(distinct, pattern=LATIN_WORD)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(halves, "letters")), distinct)
        marks = pc.fill_null(pc.struct_field(halves, "marks"), "")
        parts = pa.concat_arrays([letters, marks]).dictionary_encode()
        pairs = parts.indices.to_numpy().reshape(2, -1)
        met = np.bincount(pairs.ravel(), np.tile(np.bincount(order, minlength=len(distinct)), 2), len(parts.dictionary))
        ids, bounds, places = self.codes(parts.dictionary, met.astype(np.int64))
        ids, bounds = gather(ids, bounds, places[pairs.T.ravel()])
        ids, bounds = gather(ids, bounds[::2], order)
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return ids, bounds[np.concatenate(([0], np.cumsum(counts)))]

    def codes(self, distinct: pa.Array, met: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, their bounds, and the place there of each of the ``distinct`` words, which were ``met`` so often."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct), " ")[0].as_py()
        words = joined.split(" ") if len(distinct) else []
        places = np.fromiter((self.kept.get(w, -1) for w in words), np.int64, len(words))
        self.met[places[places >= 0]] += met[places >= 0]
        latin, other, odd = [], [], []
        for i in np.flatnonzero(places < 0).tolist():
            word = words[i]
            (odd if len(word) > LONGEST_KEPT or MARK in word else latin if LATIN_HALF.fullmatch(word) else other).append(i)
        known, keep, new = len(self.kept), latin + other, latin + other + odd
        places[new] = np.arange(known, known + len(new))
        found = [
            *self.encode_joined(self.latin, [words[i] for i in latin], byte_letters),
            *self.encode_joined(tokenizer(self.path), [words[i] for i in other], str),
            *((np.array(ids, "<u4"), [len(ids)]) for ids in encode(self.path, [words[i] for i in odd])),
        ]
        ids = np.concatenate([self.ids, *(i for i, _ in found)])
        bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate([[], *(n for _, n in found)]), dtype=np.int64)])
        self.kept.update(zip((words[i] for i in keep), range(known, known + len(keep))))
        self.bounds, self.met = bounds[: len(self.kept) + 1], np.concatenate([self.met, met[keep]])
        self.ids = ids[: self.bounds[-1]]
        if len(self.kept) > KEPT_IDS:
            self.make_room()
        return ids, bounds, places

    def encode_joined(self, encoder, words: list[str], write: Callable[[str], str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of ``words``, and how many each has, many words at a time: a mark, a
        word of its own, stands between them."""
        for a in range(0, len(words), JOINED_WORDS):
            joined = write(f" {MARK} ".join(words[a : a + JOINED_WORDS]))
            (encoding,) = encoder.encode_batch_fast([joined], add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4")
            marks = np.flatnonzero(ids == self.mark)
            yield np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1

    def make_room(self) -> None:
        """Keep the words that were met most often."""
        stay = np.sort(np.argsort(-self.met, kind="stable")[: KEPT_IDS // 2])
        words = list(self.kept)
        self.kept = {words[place]: i for i, place in enumerate(stay.tolist())}
        self.ids, self.bounds = gather(self.ids, self.bounds, stay)
        self.met = self.met[stay] // 2


@functools.cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def runs(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of rows whose ``sizes`` add up to about ``most``, so
    that memory does not follow the batch size."""
    start = end = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield start, end
            start, total = end, 0
    if start < end:
        yield start, end


def slices(texts: list, most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Runs of ``texts`` with about ``most`` characters each."""
    return runs((len(t or "") for t in texts), most)


class WordCounts:
    """Token counts of whole texts for byte-level tokenizers, which keep white
    space and join one space to the word after it.

    Such a tokenizer always begins a new word where white space follows another
    character, so a text can be counted word by word, each with the white space
    before it.
    """

    WORD = re.compile(r"\s*\S+|\s+")

    def __init__(self, path: str):
        self.path = path
        self.kept: dict[str, int] = {}
        vocabulary = tokenizer(path).get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def count(self, texts: list[str]) -> list[int]:
        plain = [None if SEPARATORS.search(t) else self.WORD.findall(t) for t in texts]
        words = set().union(*(w for w in plain if w)) - self.kept.keys()
        if len(self.kept) + len(words) > KEPT_WORDS:
            self.kept.clear()
            words = set().union(*(w for w in plain if w))
        # Words after a single space are encoded in one call: only their first token has the space.
        single = [w for w in words if w[0] == " " and not w[1:2].isspace() and len(w) > 1]
        if single:
            ids = np.array(encode(self.path, ["".join(single)])[0])
            starts = np.flatnonzero(self.spaced[ids])
            self.kept.update(zip(single, np.diff(np.append(starts, len(ids))).tolist(), strict=True))
        rest = [w for w in words if w not in self.kept]
        self.kept.update(zip(rest, map(len, encode(self.path, rest))))
        return [
            len(encode(self.path, [t])[0]) if ws is None else sum(map(self.kept.__getitem__, ws))
            for t, ws in zip(texts, plain)
        ]


@functools.cache
def word_counts(path: str) -> WordCounts:
    return WordCounts(path)
