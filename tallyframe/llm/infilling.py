"""Fill-in-the-middle examples: a text cut in three and reordered, so that a model learns to fill gaps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Class of every byte, in three bits: the first is set where a character starts, the second where
# a line starts, the third where a word starts.  A unit is the set of classes that have its bit.
CHARACTER, LINE, WORD = 4, 2, 1
UNITS = {"character": (CHARACTER,), "line": (CHARACTER | LINE, CHARACTER | LINE | WORD), "word": (CHARACTER | WORD, CHARACTER | LINE | WORD)}
# Set bits are counted ahead for blocks of this many bytes of bits.
BLOCK = 64
ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of each byte of a UTF-8 text; words are separated by ASCII white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    after_space, after_line = np.ones(len(data), bool), np.ones(len(data), bool)
    after_space[1:], after_line[1:] = space[:-1], data[:-1] == 10
    starts = (data & 0xC0) != 0x80
    return starts * np.uint8(CHARACTER) + after_line * np.uint8(LINE) + (after_space & ~space) * np.uint8(WORD)


class WaveletMatrix:
    """Counts of each class before any place of a sequence, from one bit vector per bit of the class.

    Each level holds one bit of all symbols, highest first, after which symbols with a 0 move
    ahead of those with a 1, both in their order.
    """

    def __init__(self, symbols: np.ndarray, bits: int = 3) -> None:
        self.size, self.levels = len(symbols), []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(ones)
            sums = np.add.reduceat(ONES[packed], np.arange(0, len(packed), BLOCK), dtype=np.int64) if len(packed) else []
            before = np.concatenate([[0], np.cumsum(sums, dtype=np.int64)])
            self.levels.append((packed, before, self.size - int(before[-1])))
            if bit:
                symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def ones(self, level: int, place: int) -> int:
        """Set bits of a level before a place."""
        packed, before, _ = self.levels[level]
        byte, rest = divmod(place, 8)
        block = byte // BLOCK
        count = int(before[block]) + int(ONES[packed[block * BLOCK : byte]].sum())
        return count + (int(ONES[packed[byte] >> (8 - rest)]) if rest else 0)

    def rank(self, symbol: int, place: int, levels: int | None = None) -> int:
        """How many of the first ``place`` symbols equal ``symbol`` in its first ``levels`` bits (all by default)."""
        start, stop, depth = 0, place, len(self.levels)
        for level in range(levels or depth):
            first, last = self.ones(level, start), self.ones(level, stop)
            if symbol >> (depth - 1 - level) & 1:
                zeros = self.levels[level][2]
                start, stop = zeros + first, zeros + last
            else:
                start, stop = start - first, stop - last
        return stop - start


class Boundaries:
    """Places where the characters, words or lines of a UTF-8 text start."""

    def __init__(self, data: bytes, unit: str) -> None:
        self.matrix = WaveletMatrix(byte_classes(np.frombuffer(data, np.uint8)))
        self.classes = UNITS[unit]
        # The highest bit alone tells characters, so their rank needs only the first level.
        self.levels = 1 if unit == "character" else None
        self.count = self.before(self.matrix.size)

    def before(self, place: int) -> int:
        """Units that start among the first ``place`` bytes: the ranks of the unit's classes together."""
        return sum(self.matrix.rank(symbol, place, self.levels) for symbol in self.classes)

    def cut(self, units: int) -> int:
        """The place after the first ``units`` units, found by bisection on their counts."""
        if units >= self.count:
            return self.matrix.size
        low, high = 0, self.matrix.size
        while low < high:
            middle = (low + high) // 2
            if self.before(middle + 1) > units:
                high = middle
            else:
                low = middle + 1
        return low if units else 0


def draws(id_value: Column, seed: int = 1) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 drawn from an id, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_value.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infill(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "character",
    plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
) -> DataFrame:
    """Add the struct ``infill``: each whole text rewritten as a fill-in-the-middle example.

    Two cuts drawn from the id part a text into prefix, middle and suffix.  Its fields are

    * ``n``: units (characters, words or lines) of the text,
    * ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first_percent`` of
      the examples) or ``plain`` (left as it is; ``plain_percent`` of the texts, empty ones and those that hold a mark),
    * ``prefix_units`` and ``middle_units``, null when plain, and ``output``, the example's text.

    Null text counts as empty.  Rows with equal ids and texts are cut alike.  A column
    named ``infill`` is replaced; all others stay.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {sorted(UNITS)}, not {unit!r}")

    @F.pandas_udf("n long, form string, prefix_units long, middle_units long, output string")
    def rewrite(text: pd.Series, one: pd.Series, two: pd.Series, plain: pd.Series, order: pd.Series) -> pd.DataFrame:
        rows = []
        for body, a, b, kept, turn in zip(text, one.tolist(), two.tolist(), plain.tolist(), order.tolist()):
            data = body.encode()
            boundaries = Boundaries(data, unit)
            n = boundaries.count
            if kept or not data or any(mark in body for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((n, "plain", None, None, body))
                continue
            first, last = sorted((a % (n + 1), b % (n + 1)))
            start, stop = boundaries.cut(first), boundaries.cut(last)
            prefix, middle, suffix = (part.decode() for part in (data[:start], data[start:stop], data[stop:]))
            if turn:
                form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
            else:
                form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
            rows.append((n, form, first, last - first, output))
        frame = pd.DataFrame(rows, columns=["n", "form", "prefix_units", "middle_units", "output"])
        return frame.astype({"n": "int64", "prefix_units": "Int64", "middle_units": "Int64"})

    one, two, plain, order = draws(F.col(id_col), seed)
    chosen = rewrite(whole_text(F.col(text_col)), one, two, plain % 100 >= 100 - plain_percent, order % 100 < suffix_first_percent)
    return docs.withColumn("infill", chosen)


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    before = lambda text, mark: F.substring_index(text, mark, 1)
    after = lambda text, mark: F.substring(text, F.locate(mark, text) + F.lit(len(mark)), F.length(text))
    middle = after(output, MIDDLE)
    psm = F.concat(before(after(output, PREFIX), SUFFIX), middle, before(after(output, SUFFIX), MIDDLE))
    spm = F.concat(before(after(output, PREFIX), MIDDLE), middle, before(after(output, SUFFIX), PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
