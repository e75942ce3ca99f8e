"""Stretches of text that repeat a phrase again and again, found through suffix trees."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyframe.llm.common import whole_text

# Words of documents that are searched together, and places of the table that counts their triples.
CHUNK_WORDS = 500_000
TRIPLE_SLOTS = 1 << 22

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


class SuffixTree:
    """Ukkonen's suffix tree of a sequence, with constant-time common extensions.

    The sequence holds numbers from 1; a 0 is put after it.  An Euler tour of the tree lists the
    letters on the way to every node it passes, and two suffixes share as many as
    the lowest number between their leaves says.
    """

    def __init__(self, sequence: list[int]) -> None:
        self.symbols = [*sequence, 0]
        self._build()
        self._tour()

    def _build(self) -> None:
        symbols, size = self.symbols, len(self.symbols)
        start, end, link, children, suffix = [0], [0], [0], [{}], [-1]

        def node(first: int, last: int, leaf: int) -> int:
            start.append(first)
            end.append(last)
            link.append(0)
            children.append(None if leaf >= 0 else {})
            suffix.append(leaf)
            return len(start) - 1

        at, edge, length, leaves = 0, 0, 0, 0
        for i, symbol in enumerate(symbols):
            split = 0
            while leaves <= i:
                if length == 0:
                    edge = i
                child = children[at].get(symbols[edge])
                if child is None:
                    children[at][symbols[edge]] = node(i, size, leaves)
                    if split:
                        link[split] = at
                    split = 0
                else:
                    span = end[child] - start[child]
                    if length >= span:
                        at, edge, length = child, edge + span, length - span
                        continue
                    if symbols[start[child] + length] == symbol:
                        length += 1
                        if split:
                            link[split] = at
                        break
                    middle = node(start[child], start[child] + length, -1)
                    children[at][symbols[edge]] = middle
                    start[child] += length
                    children[middle] = {symbols[start[child]]: child, symbol: node(i, size, leaves)}
                    if split:
                        link[split] = middle
                    split = middle
                leaves += 1
                if at == 0 and length:
                    length, edge = length - 1, edge + 1
                elif at:
                    at = link[at]
        self.start, self.end, self.children, self.suffix = start, end, children, suffix

    def _tour(self) -> None:
        start, end, children, suffix = self.start, self.end, self.children, self.suffix
        depths, places = [], [0] * len(self.symbols)
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            depths.append(depth)
            if node < 0:  # back at a parent
                continue
            if suffix[node] >= 0:
                places[suffix[node]] = len(depths) - 1
                continue
            below = children[node]
            for symbol in sorted(below, reverse=True):
                child = below[symbol]
                stack.append((-1, depth))
                stack.append((child, depth + end[child] - start[child]))
        self.places, self.depths = np.array(places), np.array(depths)

    @cached_property
    def lowest(self) -> list[np.ndarray]:
        """Lowest depth of every stretch of the tour whose length is a power of two."""
        rows = [self.depths]
        while 2 << (len(rows) - 1) <= len(self.depths):
            half = 1 << (len(rows) - 1)
            rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
        return rows

    def reverse_ranks(self) -> list[int]:
        """Rank of every suffix when larger symbols come first, but the end of the sequence before them."""
        children, suffix = self.children, self.suffix
        ranks, rank, stack = [0] * len(self.symbols), 0, [0]
        while stack:
            node = stack.pop()
            if suffix[node] >= 0:
                ranks[suffix[node]] = rank
                rank += 1
                continue
            below = children[node]
            stack += [below[symbol] for symbol in sorted(below) if symbol]
            if 0 in below:
                stack.append(below[0])
        return ranks

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``one`` and from ``two`` share (places up to the sequence's end)."""
        first, last = np.sort([self.places[one], self.places[two]], axis=0)
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        result = np.empty(len(first), np.int64)
        for k in np.unique(level):
            rows = level == k
            result[rows] = np.minimum(self.lowest[k][first[rows]], self.lowest[k][last[rows] - (1 << int(k)) + 1])
        return result


def lyndon_ends(ranks: list[int]) -> list[int]:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    ends, open_places = [0] * len(ranks), []
    for i in range(len(ranks) - 1, -1, -1):
        while open_places and ranks[open_places[-1]] > ranks[i]:
            open_places.pop()
        ends[i] = open_places[-1] if open_places else len(ranks)
        open_places.append(i)
    return ends


def maximal_runs(sequence: list[int]) -> np.ndarray:
    """All (start, length, period) where a sequence repeats its smallest period at least twice.

    Every run holds a Lyndon word as long as its period, the longest one at its place in the order of the symbols or in
    the reverse order.  Each such word is extended to both sides as far as its period holds.
    """
    size = len(sequence)
    forward, backward = SuffixTree(sequence), SuffixTree(sequence[::-1])
    start = np.tile(np.arange(size), 2)
    # The tour meets the suffixes in their order.
    end = np.array(lyndon_ends(forward.places.tolist()[:-1]) + lyndon_ends(forward.reverse_ranks()[:-1]))
    after = forward.common(start, end)
    before = backward.common(size - start, size - end)
    period = end - start
    found = np.stack([start - before, before + period + after, period], axis=1)
    return np.unique(found[found[:, 1] >= 2 * period], axis=0)


def repeating_stretches(words: np.ndarray, document: np.ndarray, repeats: int) -> list[tuple[int, int]]:
    """Stretches (first word, end) of the documents outside which no phrase stands ``repeats`` times in a row.

    In a run of at least ``repeats`` (3 or more) periods and six words, every three words in a row stand at
    least ``repeats - 1`` times.  Words that no such triple covers part the documents into
    stretches, where triples are counted again, until nothing more goes.  Triples are counted by
    hash, so a stretch may be longer than needed.
    """
    place, group, left = np.arange(len(words)), document, -1
    mixer = np.uint64(0x9E3779B97F4A7C15)
    while len(place) >= 6:
        key = group[:-2].astype(np.uint64)
        for shift in range(3):
            key = (key ^ words[place[shift : len(place) - 2 + shift]].astype(np.uint64)) * mixer
            key ^= key >> np.uint64(29)
        slot = (key % np.uint64(TRIPLE_SLOTS)).astype(np.int64)
        often = (np.bincount(slot, minlength=TRIPLE_SLOTS)[slot] >= repeats - 1) & (group[:-2] == group[2:])
        edges = np.flatnonzero(np.diff(often, prepend=False, append=False))
        first, count = edges[::2], edges[1::2] - edges[::2] + 2
        first, count = place[first[count >= 6]], count[count >= 6]
        if often.sum() == left:
            return list(zip(first.tolist(), (first + count).tolist()))
        left = often.sum()
        # Stretches may share a word or two, which then stand in both.
        group = np.repeat(np.arange(len(count)), count)
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(group))
    return []


def find_runs(documents: list[list[bytes]], repeats: int, min_words: int) -> list[np.ndarray]:
    """For each list of words, the (start, length, period) of its maximal runs by start and period."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers) + 1) for words in documents for word in words], np.int64)
    sizes = np.array([len(words) for words in documents], np.int64)
    first = np.cumsum(sizes) - sizes
    document = np.repeat(np.arange(len(documents)), sizes)
    found: list[list[np.ndarray]] = [[] for _ in documents]
    for start, end in repeating_stretches(words, document, repeats):
        _, sequence = np.unique(words[start:end], return_inverse=True)
        runs = maximal_runs((sequence + 1).tolist())
        runs = runs[runs[:, 1] >= np.maximum(min_words, repeats * runs[:, 2])]
        runs[:, 0] += start - first[document[start]]
        found[document[start]].append(runs)
    return [np.concatenate(runs) if runs else np.empty((0, 3), np.int64) for runs in found]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period : start + length] = False
    return b" ".join(words if len(runs) == 0 else [words[i] for i in np.flatnonzero(kept).tolist()])


def collapse_runs(docs: DataFrame, text_col: str = "text", repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Add ``runs`` and ``collapsed``: phrases that a text repeats in a row, and the text with one copy of each.

    A run is a stretch of words whose smallest period fits in it at least ``repeats`` times (3 or more), of
    ``min_words`` (6 or more) words at least, that can't be extended.  ``runs`` lists start (from 0), length and
    period in words, by start and period.  ``collapsed`` is the words outside the later periods of all runs,
    joined by single spaces.  Words are parted by ASCII white space and compared exactly.

    Null and empty texts have no runs and an empty ``collapsed``.  Each row is judged
    by itself, so repeated rows get equal results.  Columns with these two names are replaced.
    Memory grows with the longest text.
    """
    if repeats < 3 or min_words < 6:
        raise ValueError("runs of fewer than 3 periods or 6 words are not searched")
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    body = next(name for name in ("body", "body_", "body__") if name not in kept)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # trees are many small objects without cycles, which collection would visit in vain
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(body))
            rest = batch.drop_columns(body)
            part, size, first = [], 0, 0
            for i in range(len(texts)):
                part.append(texts[i].as_py().encode().split())
                size += len(part[-1])
                if size >= CHUNK_WORDS or i == len(texts) - 1:
                    runs = find_runs(part, repeats, min_words)
                    collapsed = pa.array([collapse(words, found).decode() for words, found in zip(part, runs)], pa.string())
                    offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                    fields = [pa.array(column) for column in np.concatenate(runs).T.copy()]
                    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                    rows = rest.slice(first, len(part))
                    yield rows.append_column("runs", lists).append_column("collapsed", collapsed)
                    part, size, first = [], 0, i + 1

    schema = StructType([*docs.select(*[_quoted(c) for c in kept]).schema.fields, StructField("runs", RUNS), StructField("collapsed", StringType())])
    return docs.select(*[_quoted(c) for c in kept], whole_text(F.col(text_col)).alias(body)).mapInArrow(search, schema)


def _quoted(column: str) -> str:
    return f"`{column}`"
