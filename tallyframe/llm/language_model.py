"""Document perplexity under an interpolated modified Kneser-Ney model of trusted text.

Documents are stored in blocks of some million words.  A block asks once for the count of each
word pair that it holds, however often its documents repeat the pair, so that what is shuffled
grows with the different pairs of a block and not with its words.  Pairs are counted in rounds, and
documents scored in rounds, each of which frees its shuffled data before the next begins.  Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.common import split_words, stored

# Stand for the start and the end of a text; no word contains a space.
START, END = " <", " >"
# Words of one block, and of the blocks whose pairs one task counts.  Only a longer text makes a larger block.
BLOCK_WORDS = 3_000_000
# Parts in which pairs are counted and blocks scored.  More rounds need less disk at once.
ROUNDS = 4

BLOCK = "block long, size long, vocabulary array<long>, words binary, lengths binary"
REQUEST = "shard long, block long, before binary, word binary, uses binary"
KINDS = ["ones", "twos", "threes", "fours", "more"]
ANSWER = f"block long, shard long, counts binary, word long, total long, kinds long, {', '.join(f'{k} long' for k in KINDS)}"


def names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def text_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, between its start and end marks.

    Of a billion words, 48 bits confuse a few in a million, which no perplexity shows.
    """
    words = F.concat(F.array(F.lit(START)), split_words(F.lower(text)), F.array(F.lit(END)))
    return F.transform(words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 16))


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers from 0: first the lowest byte of each, then the next, as equal bytes compress well together."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return bytes([values.itemsize]) + zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(columns.T).view(f"u{data[0]}").ravel().astype(np.int64)


def row_slices(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.Table]:
    """The rows of all batches in order, cut where about ``words`` words are together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(batch["hashes"].value_lengths().to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(int(np.searchsorted(ends, before + words - size, "right")), at + (not held))
            if to > at:
                held.append(batch.slice(at, to - at))
                size += ends[to - 1] - before
                at = to
            if at < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def word_blocks(docs: DataFrame, text_col: str) -> DataFrame:
    """Documents in blocks: each word as its rank in the block's vocabulary, and all columns but the text."""
    kept = F.struct(*[c for c in docs.columns if c != text_col], F.lit(0).alias("_"))
    rows = docs.select(kept.alias("row"), text_hashes(F.col(text_col)).alias("hashes"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, BLOCK_WORDS):
            part = part.combine_chunks()
            hashes = part["hashes"].combine_chunks()
            vocabulary, place, uses = np.unique(hashes.flatten().to_numpy(), return_inverse=True, return_counts=True)
            by_use = np.argsort(-uses, kind="stable")
            rank = np.empty_like(by_use)
            rank[by_use] = np.arange(len(by_use))
            columns = [
                pa.array([int.from_bytes(np.random.default_rng().bytes(7))]), pa.array([len(place)]),
                pa.array([vocabulary[by_use]], pa.list_(pa.int64())), pa.array([pack(rank[place])], pa.binary()),
                pa.array([pack(hashes.value_lengths().to_numpy())], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["row"].combine_chunks()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*names(BLOCK), "rows"])

    schema = T.StructType.fromDDL(BLOCK).add("rows", T.ArrayType(rows.schema["row"].dataType))
    return stored(rows.mapInArrow(encode, schema), "word-blocks")


def trusted_places(blocks: DataFrame, trusted: str | DataFrame) -> DataFrame:
    """Where the trusted documents of each block stand in it, as often as they match a table of trusted keys."""
    rows = blocks.select("block", F.posexplode("rows").alias("place", "row"))
    if isinstance(trusted, str):
        rows = rows.where(F.col("row")[trusted])
    else:
        keys = trusted.select(F.struct("*").alias("key"))
        rows = rows.join(keys, [F.col("row")[c] == F.col("key")[c] for c in trusted.columns])
    return stored(rows.groupBy("block").agg(F.collect_list("place").alias("trusted")), "trusted-rows", free_shuffles=True)


class Pairs:
    """The different word pairs of a block in the order of their shards, and which of them each prediction is.

    With ``part``, only those of the shards that this round counts.
    """

    def __init__(self, block: dict, side: int, part: int | None = None):
        self.vocabulary = np.asarray(block["vocabulary"], np.int64)
        # Ranks and places fit 32 bits; several such arrays of a block are in memory at once.
        words, lengths = unpack(block["words"]).astype(np.int32), unpack(block["lengths"])
        last = np.cumsum(lengths) - 1
        before, word = np.delete(words, last), np.delete(words, last - lengths + 1)
        self.document = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths - 1)
        # Shards form a square, so that the pairs of one very frequent word spread over a row or column of it.
        cell = (self.vocabulary % side).astype(np.int32)
        if part is not None:
            own = (cell[before] * side + cell[word]) % ROUNDS == part
            before, word, self.document = before[own], word[own], self.document[own]
        pair = before * np.int64(len(self.vocabulary)) + word
        del words, before, word
        pair, place = np.unique(pair, return_inverse=True)
        before, word = (ids.astype(np.int32) for ids in np.divmod(pair, len(self.vocabulary)))
        shard = cell[before] * side + cell[word]
        order = np.argsort(shard, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        self.before, self.word, self.shard, self.place = before[order], word[order], shard[order], rank[place]


def requests(blocks: DataFrame, side: int, part: int) -> DataFrame:
    """What each block asks each shard of a round: its different pairs, and how often trusted documents of the block use them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                pairs = Pairs(block, side, part)
                if not len(pairs.word):
                    continue
                trusted = np.bincount(np.array(block["trusted"] or [], np.int64), minlength=len(unpack(block["lengths"])))
                uses = np.bincount(pairs.place, trusted[pairs.document], len(pairs.word)).astype(np.int64)
                starts = np.flatnonzero(np.diff(pairs.shard, prepend=-1))
                rows = []
                for a, b in zip(starts, [*starts[1:], len(uses)]):
                    before, word = (pack(pairs.vocabulary[ids[a:b]]) for ids in (pairs.before, pairs.word))
                    rows.append((int(pairs.shard[a]), block["block"], before, word, pack(uses[a:b])))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names(REQUEST))

    return blocks.select("block", "vocabulary", "words", "lengths", "trusted").mapInArrow(ask, REQUEST)


def count_pairs(asked: pa.Table) -> pa.Table:
    """Add the uses of each pair over all blocks: one row of counts for each block, and one of statistics for each word."""
    asked = asked.to_pydict()
    before, word, uses = (np.concatenate([unpack(v) for v in asked[c]]) for c in ("before", "word", "uses"))
    _, first, place = np.unique(before * 0x9E3779B97F4A7C1 + word, return_index=True, return_inverse=True)
    n = np.bincount(place, uses).astype(np.int64)
    ends = np.cumsum([0, *[len(unpack(v)) for v in asked["uses"]]])
    counts = [pack(n[place[a:b]]) for a, b in zip(ends, ends[1:])]
    answers = pa.table({"block": asked["block"], "shard": asked["shard"], "counts": counts})

    seen = n > 0
    before, word, n = before[first][seen], word[first][seen], n[seen]
    words, own = np.unique(np.concatenate([before, word]), return_inverse=True)
    as_context, as_word = own[: len(n)], own[len(n) :]
    total = lambda at, weights=None: np.bincount(at, weights, len(words)).astype(np.int64)
    columns = {"word": words, "total": total(as_context, n), "kinds": total(as_word)}
    columns |= {name: total(as_context[n == i]) for i, name in enumerate(KINDS[:4], 1)} | {"more": total(as_context[n > 4])}
    schema = pa.schema([(name, pa.binary() if name == "counts" else pa.int64()) for name in names(ANSWER)])
    return pa.concat_tables([answers, pa.table(columns)], promote_options="default").select(schema.names).cast(schema)


def discounts(n1: int | None, n2: int | None, n3: int | None, n4: int | None) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of none, one, two, and three or more."""
    n1, n2, n3, n4 = (n or 0 for n in (n1, n2, n3, n4))
    y = n1 / max(n1 + 2 * n2, 1)
    found = [i - (i + 1) * y * after / max(own, 1) for i, (own, after) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)]
    return [0.0, *[min(max(d, 0.1), i - 0.1) for i, d in enumerate(found, 1)]]


def word_chances(answers: DataFrame) -> tuple[DataFrame, list[float], float]:
    """Each word's ``total`` uses and ``spare`` probability as a context, and its continuation ``chance``.

    Also returns the discounts of pair counts and the chance of an unknown word.
    """
    words = answers.where("word IS NOT NULL").groupBy("word").agg(*[F.sum(c).alias(c) for c in ("total", "kinds", *KINDS)])
    words = stored(words, "word-counts", free_shuffles=True)
    taken = discounts(*words.agg(*[F.sum(c) for c in KINDS[:4]]).first())
    kinds_taken = discounts(*words.agg(*[F.count_if(F.col("kinds") == i) for i in (1, 2, 3, 4)]).first())
    off = F.get(F.array(*map(F.lit, kinds_taken)), F.least("kinds", F.lit(3)).cast("int"))
    total, spare, size = words.agg(F.sum("kinds"), F.sum(off), F.count_if(F.col("kinds") > 0) + 1).first()
    unknown = (spare or 1.0) / (total or 1) / size
    left = F.col("ones") * taken[1] + F.col("twos") * taken[2] + (F.col("threes") + F.col("fours") + F.col("more")) * taken[3]
    return words.select(
        "word", "total", F.when(F.col("total") > 0, left / F.col("total")).otherwise(1.0).cast("float").alias("spare"),
        ((F.col("kinds") - off) / (total or 1) + unknown).cast("float").alias("chance"),
    ), taken, unknown


def perplexity(docs: DataFrame, trusted: str | DataFrame = "trusted", text_col: str = "text") -> DataFrame:
    """Word ``perplexity`` of every whole text under a model of the trusted texts.

    ``trusted`` names a boolean column, or is a table of keys, such as ids, whose columns ``docs`` also has; a
    text then counts as often as its keys stand there.  Returns all columns but the text, stored.  Null text
    counts as empty, whose only prediction is its end.  Every row is scored by itself, also where rows share an
    id.  Without trusted text all words are equally unlikely.  A column named ``perplexity`` is replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c != "perplexity"])
    blocks = word_blocks(docs, text_col)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    side = math.ceil(math.sqrt(ROUNDS * max(size, 1) / BLOCK_WORDS))
    rounds = range(min(ROUNDS, side * side))
    asking = blocks.join(trusted_places(blocks, trusted), "block", "left")
    count = lambda part: requests(asking, side, part).groupBy("shard").applyInArrow(count_pairs, ANSWER)
    answers = reduce(DataFrame.union, [stored(count(part), "pair-counts", free_shuffles=True) for part in rounds])
    words, taken, unknown = word_chances(answers)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = block["rows"].combine_chunks().flatten()
        pairs = Pairs(block.drop_columns(["rows"]).to_pylist()[0], side)
        asked = found.filter(found["counts"].is_valid()).select(["shard", "counts"]).sort_by("shard")
        n = np.concatenate([unpack(v) for v in asked["counts"].to_pylist()])
        own = found.filter(found["rank"].is_valid())
        at = own["rank"].to_numpy()
        total, spare, chance = (np.full(len(pairs.vocabulary), default) for default in (1.0, 1.0, unknown))
        for values, name in ((total, "total"), (spare, "spare"), (chance, "chance")):
            values[at] = own[name].to_numpy()
        seen = (n - np.array(taken)[np.minimum(n, 3)]) / np.maximum(total[pairs.before], 1)
        logs = np.log(seen + spare[pairs.before] * chance[pairs.word])[pairs.place]
        mean = np.bincount(pairs.document, logs, len(rows)) / np.bincount(pairs.document, minlength=len(rows))
        return pa.table({"row": rows, "perplexity": np.exp(-mean)})

    schema = T.StructType().add("row", blocks.schema["rows"].dataType.elementType).add("perplexity", "double")

    def score_part(part: int) -> DataFrame:
        own = F.pmod("block", F.lit(len(rounds))) == part
        known = blocks.where(own).select("block", F.posexplode("vocabulary").alias("rank", "word")).join(words, "word").drop("word")
        counts = answers.where("counts IS NOT NULL").where(own).select("block", "shard", "counts")
        found = counts.unionByName(known, allowMissingColumns=True).groupBy("block")
        return blocks.where(own).groupBy("block").cogroup(found).applyInArrow(score, schema)

    scored = reduce(DataFrame.union, [stored(score_part(part), "perplexity", free_shuffles=True) for part in rounds])
    return scored.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != text_col], "perplexity")


def language_limits(scored: DataFrame, quantile: float = 0.99, lang_col: str = "lang") -> DataFrame:
    """The perplexity that a share of each language's trusted texts stays below, as ``lang_col`` and ``limit``."""
    return scored.groupBy(lang_col).agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit"))
