"""Near-duplicate groups: SimHash fingerprints linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import stored
from tallyframe.llm.components import component_roots

BITS = 64
# A shard of more fingerprints than this is searched as several trees.
TREE_SIZE = 1024


def fingerprint(text: str, width: int) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes.

    A-Z count as lower case.  A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if width == 1 or len(words) <= width:
        shingles = words if width == 1 else [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    digest = xxhash.xxh64_digest
    bits = np.frombuffer(b"".join([digest(s, 42) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64) for part in np.array_split(bits, len(bits) // 65536 + 1))
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance of child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All members at most ``radius`` bits away, following only edges that can lead to one."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            member, children = open_nodes.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                yield member
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])


def linked(members: list[int], queries: list[int] | None, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints within ``radius`` of each other, without those that close a ring.

    Searches a tree of ``members`` for each query, or for each member when ``queries`` is None.
    """
    leader: dict[int, int] = {}

    def lead(value: int) -> int:
        while (up := leader.setdefault(value, value)) != value:
            leader[value] = value = leader[up]
        return value

    tree = BKTree()
    for value in members if queries is not None else ():
        tree.add(value)
    for value in members if queries is None else queries:
        for other in tree.within(value, radius):
            a, b = lead(value), lead(other)
            if a != b:
                leader[a] = b
                yield value, other
        if queries is None:
            tree.add(value)


def shard_masks(radius: int) -> list[int]:
    """Bit masks of which at least one selects equal bits in any two fingerprints within ``radius``.

    The bits are cut into ``radius`` + 2 blocks; so many differing bits leave two blocks alike.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``one``, ``two``) that connect every pair of distinct fingerprints within ``radius`` bits.

    Fingerprints that agree under a mask form a shard.  A shard's tree is built in the task
    that searches it.  A large shard is dealt to several trees, and every two trees meet in a task of their own,
    so no task holds more than two trees.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(radius)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    rows = fingerprints.select("fingerprint", F.inline(keys))
    sizes = rows.groupBy("mask", "bits").count().where("count > 1")
    trees = F.ceil(F.col("count") / TREE_SIZE)
    cells = (
        rows.join(sizes, ["mask", "bits"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), trees))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), trees - 1)))
        .select("mask", "bits", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("against"), "own", "fingerprint")
    )
    cell = ["mask", "bits", "tree", "against"]

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*[batch[c].tolist() for c in batch.columns]))
        links = []
        for (_, _, tree, against), group in groupby(rows, key=lambda row: row[:4]):
            sides: dict[int, list[int]] = {tree: [], against: []}
            for *_, own, value in group:
                sides[own].append(value % (1 << BITS))
            links += linked(sides[tree], None if tree == against else sides[against], radius)
            if len(links) > 50_000:
                yield _links(links)
                links = []
        yield _links(links)

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(search, "one long, two long")


def _links(links: list[tuple[int, int]]) -> pd.DataFrame:
    values = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"one": values[:, 0], "two": values[:, 1]})


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document; documents link at ``radius`` or fewer differing bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (64 bits as a signed
    number) and ``component_id``, the smallest id that can be reached over links.
    Null and empty texts have fingerprint 0 and link like others.  A null id is
    never a group's ``component_id`` unless the group has no other.
    """

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(text, width) for text in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scanned = texts.mapInPandas(scan, "id string, fingerprint long").withColumn("id", F.col("id").cast(kind))
    scanned = stored(scanned, "fingerprints")

    # Copies share a fingerprint, so only distinct ones are searched and linked.
    distinct = stored(scanned.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, radius))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = placed.join(groups, "root").select("fingerprint", "component_id")
    return scanned.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """The documents with only the smallest id left of each group, all columns unchanged.

    Rows that share that id all stay.
    """
    key = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    groups = near_groups(docs, id_col, text_col, width, radius)
    survivors = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(key(id_col).alias("key"))
    return docs.select(F.struct("*").alias("row"), key(id_col).alias("key")).join(survivors, "key", "left_semi").select("row.*")


def as_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
