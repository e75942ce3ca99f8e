"""Best-fit packing of token pieces into sequences under several capacities at once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.common import stored

# Pieces are packed in groups of about this many tokens, or this many pieces; only the last
# few sequences of a group can have room left.
GROUP_TOKENS = 4_000_000
GROUP_PIECES = 100_000


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: float, weights: tuple) -> tuple:
    """Sequence number and offset of each piece, longest piece first.

    Each open sequence has three residual capacities: tokens, documents and attention
    cost (the sum of squared lengths).  A piece goes to the sequence that meets all
    three and whose weighted residual norm is smallest once it is in; without one, it opens a new one.
    """
    capacity = np.array([max_tokens, max_documents, max_attention], float)
    scale = np.asarray(weights, float) / capacity**2
    count = len(lengths)
    left = np.zeros((3, count + 1))
    number = np.zeros(count + 1, np.int64)
    used, opened = 0, 0
    sequence, offset = np.empty(count, np.int64), np.empty(count, np.int64)
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min() if count else 0
    for i in order.tolist():
        length = int(lengths[i])
        need = np.array([length, 1.0, float(length) ** 2])
        after = left[:, :used] - need[:, None]
        fits = (after >= 0).all(axis=0)
        if fits.any():
            best = int(np.where(fits, scale @ after**2, np.inf).argmin())
        else:
            best, used = used, used + 1
            left[:, best], number[best], opened = capacity, opened, opened + 1
        sequence[i], offset[i] = number[best], max_tokens - int(left[0, best])
        left[:, best] -= need
        if left[0, best] < shortest or left[1, best] < 1:  # full: its place goes to the last open one
            used -= 1
            left[:, best], number[best] = left[:, used], number[used]
    return sequence, offset


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, max_documents: int | None = None, max_attention: float | None = None,
    weights: tuple = (1.0, 0.01, 0.01), length_col: str = "length", order_col: str | None = None,
) -> DataFrame:
    """Assign pieces of at most ``max_tokens`` tokens to as few sequences as can be.

    Adds ``sequence_id`` and ``offset``; a sequence's pieces follow each other without gaps from 0.
    Without further limits, a sequence holds any number of documents and any attention cost that its
    tokens allow.  Pieces are dealt to groups at random, and each group is packed by ``best_fit``.
    With ``order_col``, groups are ranges of that column instead, and sequence numbers follow them.
    Repeated rows are packed as often as they occur.  A piece longer than any
    capacity raises an error; null lengths count as 0.  Columns named ``sequence_id``, ``offset`` or
    ``group`` are replaced.
    """
    limits = (max_tokens, max_documents or max_tokens, max_attention or float(max_tokens) ** 2)
    pieces = stored(pieces.withColumn(length_col, F.coalesce(length_col, F.lit(0))), "pieces")
    tokens, count, longest = pieces.agg(F.sum(length_col), F.count("*"), F.max(length_col)).first()
    if count and (longest > max_tokens or longest**2 > limits[2]):
        raise ValueError(f"a piece has {longest} tokens; cut pieces to the sequence's capacity first")
    groups = max(1, math.ceil((tokens or 0) / GROUP_TOKENS), math.ceil(count / GROUP_PIECES))

    def placed(group: pa.Table, number: Callable[[np.ndarray], np.ndarray]) -> pa.Table:
        sequence, offset = best_fit(group[length_col].to_numpy().astype(np.int64), *limits, weights)
        return group.append_column("sequence_id", pa.array(number(sequence))).append_column("offset", pa.array(offset))

    def pack(group: pa.Table) -> pa.Table:
        return placed(group.drop_columns("group"), lambda sequence: sequence * groups + group["group"][0].as_py())

    def pack_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            before = TaskContext.get().partitionId() << 32
            yield from placed(pa.Table.from_batches(rows), lambda sequence: before + sequence).to_batches()

    kept = pieces.drop("sequence_id", "offset", "group")
    schema = StructType([*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    if order_col:
        return kept.repartitionByRange(groups, order_col).mapInArrow(pack_range, schema)
    dealt = kept.withColumn("group", F.floor(F.rand(17) * groups).cast("long"))
    return dealt.groupBy("group").applyInArrow(pack, schema)
