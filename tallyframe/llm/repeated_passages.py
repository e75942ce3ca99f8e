"""Removal of passages that also stand earlier in the corpus, byte for byte.

A passage counts from ``span`` bytes on.  Every string of that length (a *window*) belongs to the
smallest hash of a short gram in it, its *anchor*, so equal windows have equal anchors at the same
place.  Neighbouring windows with one anchor form a *block*; there are some thirty times fewer
blocks than windows.  Blocks that are equal as a whole repeat in one step.  Where blocks share an anchor but
differ, their windows are suffix-sorted to find those that are equal.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tallyframe.llm.common import stored, whole_text

GRAM = 32
# Windows of a document that are hashed together; results don't depend on it.
CHUNK = 1 << 16
# An anchor on more than this share of all blocks (or this many, if that is more) is resolved window by
# window, so that no task gets all its blocks.  At most that many anchors can be so frequent.
CROWDED_SHARE, CROWDED_BLOCKS = 1_000_000, 10_000
# One block in so many is counted to find frequent anchors.
SAMPLING = 16
# Windows that one task sorts at a time.
SORTED_WINDOWS = 500_000

# Places below this are byte offsets; the bits above tell apart texts that share an id.
OFFSETS = 1 << 40

BASE = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hashes:
    """Polynomial hashes of all stretches of a byte string, from the hashes of its prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        size = len(data)
        if len(_POWERS[0]) < size + 1:
            _POWERS[:] = [powers(base, 2 * size + 1) for base in (BASE, pow(BASE, -1, 1 << 64))]
        self.prefix = np.zeros(size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[0][:size], out=self.prefix[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * _POWERS[1][start]

    def all_of(self, length: int) -> np.ndarray:
        """The hash of the stretch of ``length`` bytes from every place."""
        count = len(self.prefix) - length
        return (self.prefix[length:] - self.prefix[:count]) * _POWERS[1][:count]


# Powers of the base and of its inverse, as far as needed so far.
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_blocks(data: np.ndarray, span: int, share: int = 1, turn: int = 0) -> Iterator[tuple[Hashes, int, tuple[np.ndarray, ...]]]:
    """Blocks of a text by chunks: hashes and start of the chunk, then per block its first window's
    start in the chunk, its number of windows, the anchor's distance from that start, and the anchor.
    Of the chunks, only one in ``share`` is used."""
    low = np.uint64((1 << 20) - 1)
    for first in range(turn % share * CHUNK, len(data) - span + 1, share * CHUNK):
        hashes = Hashes(data[first : first + CHUNK + span - 1])
        grams = scrambled(hashes.all_of(GRAM))
        # The place in the low bits makes the first of equal grams the smallest.
        ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        anchor = (sliding_minimum(ranked, span - GRAM + 1) & low).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        windows = np.diff(start, append=len(anchor))
        yield hashes, first, (start, windows, anchor[start] - start, grams[anchor[start]])


Rows = Callable[[Hashes, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]


def scan(texts: DataFrame, span: int, columns: str, rows: Rows, share: int = 1) -> DataFrame:
    """Rows that ``rows`` makes of the blocks of each chunk of a text (or of one chunk in ``share``), with the text's ``id``.

    A place in a text is a byte offset, with the text's version in the upper bits.
    """
    schema = StructType([texts.schema["id"], *StructType.fromDDL(columns).fields])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, bodies = batch.columns
            found, owners, size = [], [], 0
            for i, version in enumerate(versions.to_pylist()):
                data = np.frombuffer(bodies[i].as_buffer(), np.uint8)
                for hashes, first, blocks in text_blocks(data, span, share, i):
                    found.append(rows(hashes, version + first, *blocks))
                    owners.append(np.full(len(found[-1][0]), i))
                    size += len(owners[-1])
                if size > 200_000 or (found and i == len(ids) - 1):
                    values = [np.concatenate(column) for column in zip(*found)]
                    arrays = [pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for v in values]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(owners))), *arrays], names=schema.names)
                    found, owners, size = [], [], 0

    return texts.mapInArrow(search, schema)


def common_extension(hashes: Hashes, one: np.ndarray, two: np.ndarray, span: int) -> np.ndarray:
    """How many bytes, up to ``span``, follow alike from both places: a binary search on prefix hashes."""
    prefix = hashes.prefix
    # Brings hashes of stretches that start at ``one`` to the power of those that start at ``two``.
    factor = _POWERS[0][np.maximum(two - one, 0)] * _POWERS[1][np.maximum(one - two, 0)]
    length = np.full(len(one), span)
    differ = np.flatnonzero((prefix[one + span] - prefix[one]) * factor != prefix[two + span] - prefix[two])
    one, two, factor = one[differ], two[differ], factor[differ]
    shared, before_one, before_two = np.zeros(len(one), np.int64), prefix[one], prefix[two]
    for step in (1 << bit for bit in reversed(range(span.bit_length()))):
        reach = np.minimum(shared + step, span)
        after_one, after_two = prefix[one + reach], prefix[two + reach]
        same = (after_one - before_one) * factor == after_two - before_two
        shared[same] = reach[same]
        before_one[same], before_two[same] = after_one[same], after_two[same]
    length[differ] = shared
    return length


def sort_suffixes(data: np.ndarray, hashes: Hashes, places: np.ndarray, group: np.ndarray, span: int) -> np.ndarray:
    """The places of each group, which stand together, in the order of the ``span`` bytes from them.

    A merge sort of all groups at once: in every round, each place finds its rank in the neighbouring run by
    bisection.  Equal suffixes keep their order.
    """
    start = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(start, append=len(group))
    first, last = np.repeat(start, size), np.repeat(start + size, size)
    slot, width = np.arange(len(places)), 1
    while width < size.max(initial=0):
        run = (slot - first) // width
        begin = first + (run ^ 1) * width
        low, high = np.minimum(begin, last), np.minimum(begin + width, last)
        begin = low.copy()
        after = run % 2 == 1
        open_rows = np.flatnonzero(low < high)
        while len(open_rows):
            middle = (low[open_rows] + high[open_rows]) // 2
            own, other = places[open_rows], places[middle]
            shared = common_extension(hashes, own, other, span)
            at = np.minimum(shared, span - 1)
            larger = np.where(shared == span, after[open_rows], data[other + at] < data[own + at])
            low[open_rows[larger]] = middle[larger] + 1
            high[open_rows[~larger]] = middle[~larger]
            open_rows = open_rows[low[open_rows] < high[open_rows]]
        target = first + run // 2 * 2 * width + (slot - first) % width + low - begin
        merged = np.empty_like(places)
        merged[target] = places
        places, width = merged, 2 * width
    return places


def later_windows(blocks: pa.Table, span: int) -> pa.Table:
    """Windows of the given blocks that also stand in an earlier one, as stretches of ``windows`` from ``place``.

    Blocks have ``id``, ``place``, ``before`` (the anchor's distance), ``anchor`` and ``body``.
    """
    blocks = blocks.sort_by([("anchor", "ascending"), ("id", "ascending"), ("place", "ascending")]).combine_chunks()
    ids, place, anchor = blocks["id"], blocks["place"].to_numpy(), blocks["anchor"].to_numpy()
    # Rows that share id, text and place are one.
    copies = pc.fill_null(pc.equal(ids.slice(1), ids.slice(0, len(ids) - 1)), True).to_numpy()
    fresh = np.append(True, ~(copies & (np.diff(place) == 0) & (np.diff(anchor) == 0)))
    blocks, place, anchor = blocks.filter(pa.array(fresh)), place[fresh], anchor[fresh]

    bodies = blocks["body"].to_pylist()
    data = np.frombuffer(b"".join(bodies), np.uint8)
    length = np.array([len(body) for body in bodies])
    windows = length - span + 1
    owner = np.repeat(np.arange(len(bodies)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    places = np.repeat(np.cumsum(length) - length, windows) + inside
    # Equal windows have the same anchor at the same distance.
    group = np.repeat(np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0), windows) * span
    group += blocks["before"].to_numpy()[owner] - inside
    order = np.argsort(group, kind="stable")

    hashes = Hashes(data)
    ranked = sort_suffixes(data, hashes, places[order], group[order], span)
    same = np.diff(group[order]) == 0
    one, two = ranked[:-1][same], ranked[1:][same]
    equal = common_extension(hashes, one, two, span) == span
    one, two = one[equal], two[equal]
    if len(one):  # hashes may collide, bytes can't
        strings = np.lib.stride_tricks.sliding_window_view(data, span)
        two = two[(strings[one] == strings[two]).all(axis=1)]
    repeated = np.zeros(len(data) + 1, bool)
    repeated[two] = True
    flags = repeated[places]
    begins = np.flatnonzero(flags & ~(np.append(False, flags[:-1]) & (inside > 0)))
    ends = np.flatnonzero(flags & ~(np.append(flags[1:], False) & (np.append(inside[1:], 0) > 0)))
    rows = owner[begins]
    return pa.table({"id": blocks["id"].take(pa.array(rows)), "place": place[rows] + inside[begins], "windows": ends - begins + 1})


def repeated_windows(texts: DataFrame, span: int) -> DataFrame:
    """Windows that also start earlier, as ``id``, ``place``, ``windows`` and ``repeats``.

    Stretches with ``repeats`` false are exceptions to those with true.
    """
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    limit = max(CROWDED_BLOCKS, 2 * size // (span - GRAM + 2) // CROWDED_SHARE)
    sampled = scan(texts, span, "anchor long", lambda hashes, first, start, windows, before, anchor: [anchor], SAMPLING)
    frequent = sampled.groupBy("anchor").count().where(F.col("count") * SAMPLING > limit).select("anchor").collect()
    crowded = np.array([row[0] for row in frequent], np.int64).view(np.uint64)

    def whole_blocks(hashes: Hashes, first: int, start, windows, before, anchor) -> list[np.ndarray]:
        digest = scrambled(hashes.of(start, windows + span - 1))
        # Blocks with a very frequent anchor are not compared here, so each gets a group of its own.
        alone = np.isin(anchor, crowded)
        return [first + start, windows.astype(np.int16), before.astype(np.int16), anchor, digest, alone]

    blocks = scan(texts, span, "place long, windows short, before short, anchor long, digest long, alone boolean", whole_blocks)
    blocks = blocks.withColumn("spread", F.when(F.col("alone"), F.xxhash64("id", "place")).otherwise(0))
    same_anchor, same_block = Window.partitionBy("anchor", "spread"), Window.partitionBy("anchor", "spread", "digest")
    judged = blocks.select(
        "id", "place", "windows", "before", "anchor", F.when(F.col("alone"), F.col("digest")).alias("crowded"),
        (~F.struct("id", "place").eqNullSafe(F.min(F.struct("id", "place")).over(same_block))).alias("repeats"),
        (F.min("digest").over(same_anchor) != F.max("digest").over(same_anchor)).alias("shared"),
    )
    judged = stored(judged.where("repeats or shared or crowded is not null"), "blocks")
    mark = lambda repeats: [F.col("windows").cast("long").alias("windows"), F.lit(repeats).alias("repeats")]
    # All windows of crowded blocks count as repeated, but for the first ones of their kind.
    found = judged.where("repeats or crowded is not null").select("id", "place", *mark(True))

    # Where an anchor has different blocks, the first of each kind meet with their bytes.
    unclear = judged.where("shared and not repeats and crowded is null").select("id", "place", "windows", "before", "anchor", F.lit(False).alias("crowded"))
    if len(crowded):
        kinds = judged.where("crowded is not null").groupBy("anchor", "crowded")
        kinds = kinds.agg(F.min(F.struct("id", "place", "windows", "before")).alias("first"))
        unclear = unclear.unionByName(kinds.select("first.*", "anchor", F.lit(True).alias("crowded")))
    tasks = math.ceil((judged.where("shared and not repeats").agg(F.sum("windows")).first()[0] or 1) / SORTED_WINDOWS)
    wanted = unclear.groupBy("id").agg(F.collect_set(F.struct("place", "windows", "before", "anchor", "crowded")).alias("wanted"))
    offset = lambda block: (block["place"] - F.col("version") + 1).cast("int")
    own = F.filter("wanted", lambda block: block["place"].between(F.col("version"), F.col("version") + OFFSETS - 1))
    cut = F.transform(own, lambda block: F.struct(
        *[block[c].alias(c) for c in ("place", "windows", "before", "anchor", "crowded")],
        F.substring(F.col("body"), offset(block), block["windows"] + F.lit(span - 1)).alias("body"),
    ))
    bodies = by_id(texts, wanted, "inner").select("id", F.inline(cut))
    dealt = bodies.where("not crowded").drop("crowded", "windows").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    schema = StructType([texts.schema["id"], StructField("place", LongType()), StructField("windows", LongType())])
    found = found.unionAll(dealt.applyInArrow(lambda blocks: later_windows(blocks, span), schema).withColumn("repeats", F.lit(True)))
    if not len(crowded):
        return found
    # Too many blocks for one task: each window goes its own way, and partial minima find the first of its kind.
    strings = F.transform(F.sequence(F.lit(0), F.col("windows").cast("int") - 1), lambda i: F.struct(
        (F.col("place") + i).alias("place"), F.sha2(F.substring(F.col("body"), i + 1, F.lit(span)), 256).alias("string")
    ))
    every = bodies.where("crowded").select("id", F.inline(strings))
    firsts = every.groupBy("string").agg(F.min(F.struct("id", "place")).alias("first"))
    return found.unionAll(firsts.select("first.*", F.lit(1).cast("long"), F.lit(False)))


def by_id(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Texts joined with rows of their id, null matching null; both joins can share one exchange of the texts."""
    other = other.withColumnRenamed("id", "other_id")
    return texts.hint("merge").join(other, texts["id"].eqNullSafe(other["other_id"]), how).drop("other_id")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 100) -> DataFrame:
    """Each text without the bytes of strings of ``span`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one; overlapping strings count,
    and strings are judged on the texts as given.  Texts are UTF-8 bytes, so a cut may part a character.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``removed`` (start and length of each removed stretch, in
    order) and ``kept`` (the other bytes).  Null text counts as empty.  A null id comes before all others.  Rows that
    share id and text are one document: what they share isn't removed for that.  Of different texts with one id,
    some fixed one is earlier.  Other columns are not read.
    """
    if span < GRAM:
        raise ValueError(f"span must be {GRAM} or more")
    version = F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) * OFFSETS
    texts = docs.select(F.col(id_col).alias("id"), version.alias("version"), whole_text(F.col(text_col)).cast("binary").alias("body"))
    marks = repeated_windows(texts, span).groupBy("id").agg(F.collect_list(F.struct("place", "windows", "repeats")).alias("marks"))

    spans = ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType())]))
    schema = StructType([
        texts.schema["id"], StructField("n_bytes", LongType()), StructField("removed", spans), StructField("kept", BinaryType())
    ])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, bodies, marks = batch.columns
            columns = [part.to_numpy(zero_copy_only=False) for part in marks.flatten().flatten()]
            ends = np.cumsum(pc.fill_null(pc.list_value_length(marks), 0).to_numpy())
            sizes, starts, lengths, counts, kept = [], [], [], [], []
            for body, version, first, last in zip(bodies, versions.to_pylist(), [0, *ends[:-1]], ends):
                data = np.frombuffer(body.as_buffer(), np.uint8)
                place, windows, repeats = (column[first:last] for column in columns)
                removed = covered_stretches(len(data), place - version, windows, repeats, span)
                keeps = np.ones(len(data), bool)
                for start, end in removed.tolist():
                    keeps[start:end] = False
                kept.append(data[keeps].tobytes())
                sizes.append(len(data))
                counts.append(len(removed))
                starts.append(removed[:, 0])
                lengths.append(removed[:, 1] - removed[:, 0])
            stretches = pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in (starts, lengths)], ["start", "length"])
            offsets = pa.array(np.cumsum([0, *counts]), pa.int32())
            arrays = [ids, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, stretches), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return by_id(texts, marks, "left").mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def covered_stretches(size: int, offset: np.ndarray, windows: np.ndarray, repeats: np.ndarray, span: int) -> np.ndarray:
    """Start and end of the stretches of a text that repeated windows cover."""
    own = (offset >= 0) & (offset < OFFSETS)  # others belong to a text with the same id
    starts = np.zeros(size + 1, bool)
    for wanted in (True, False):
        chosen = own & (repeats == wanted)
        for start, count in zip(offset[chosen].tolist(), windows[chosen].tolist()):
            starts[start : start + count] = wanted
    first = np.flatnonzero(np.diff(starts, prepend=False) & starts)
    last = np.flatnonzero(np.diff(starts, append=False) & starts) + span
    apart = first[1:] > last[:-1]
    return np.stack([first[np.append(True, apart)[: len(first)]], last[np.append(apart, True)[: len(last)]]], axis=1)
