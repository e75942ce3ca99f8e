"""Token ids of whole texts from a byte-level BPE vocabulary, encoded in Spark tasks."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary cuts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Before a space and a visible character, PATTERN always starts a new piece, so
# the parts between such places can be encoded one by one, and common ones remembered.
PARTS = re.compile(r"(?= \S)")
REMEMBERED = 300_000


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens(vocabulary: str) -> dict[str, int]:
    """Ids of the tokens that the tokenizer file beside a rank file adds to it; none without such a file."""
    path = os.path.splitext(vocabulary)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Where a text spells out one of the ``added`` tokens, it is cut there and gets that token's own id.
    """

    def __init__(self, vocabulary: bytes, added: dict[str, int] | None = None) -> None:
        import tiktoken

        lines = (line.split() for line in vocabulary.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in (added or {}).items()}
        self.cuts = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})")
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.width[rank] = len(token)

    def encode(self, text: str) -> bytes:
        if not any(token in text for token in self.added):
            return self._ordinary(text)
        return b"".join([self.added.get(part) or self._ordinary(part) for part in self.cuts.split(text) if part])

    def _ordinary(self, text: str) -> bytes:
        parts = PARTS.split(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({part for part in parts if part not in self.known})
        if new:
            self._learn([part for part in new if part[:1] == " "])
            for part in new:
                if part not in self.known:
                    self.known[part] = np.array(self.bpe.encode_ordinary(part), "<u4").tobytes()
        return b"".join([self.known[part] for part in parts])

    def _learn(self, parts: list[str]) -> None:
        """Encode many parts in one call and cut the ids where each part's bytes end."""
        ids = np.array(self.bpe.encode_ordinary("".join(parts)), "<u4")
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(p.encode()) for p in parts]), "left") + 1
        start = 0
        for part, end in zip(parts, ends.tolist()):
            self.known[part] = ids[start:end].tobytes()
            start = end


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, end_id: int | None = 0,
    max_tokens: int | None = None,
) -> DataFrame:
    """Token ids of every whole text, ended by ``end_id`` unless that is None.

    Texts longer than ``max_tokens`` are cut into pieces of that many tokens, of which the first may
    be shorter; others are one piece.  Null text counts as empty.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``
    and ``tokens`` (little-endian unsigned 32-bit ids).  Rows with equal ids are encoded each for itself.
    """
    vocabulary = vocabulary or default_vocabulary()
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    added = added_tokens(vocabulary)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value, added)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                tokens = encoder.encode(text) + end
                count = len(tokens) // 4
                step = max_tokens or max(count, 1)
                cut = count % step or min(step, count)
                starts = [0, *range(cut, count, step)]
                rows += [
                    (doc, i, a, b - a, tokens[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], count]))
                ]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    # Ids travel as text, so that a null among whole numbers doesn't turn them into floats.
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = source.mapInPandas(pieces, "id string, piece int, start long, length long, tokens binary")
    return encoded.select(F.col("id").cast(kind).alias(id_col), "piece", "start", "length", "tokens")
