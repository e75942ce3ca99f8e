"""Exact and near duplicates against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyframe.llm import exact_dedup, simhash_dedup
from tallyframe.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, key string, row string, count long"


def table(spark, texts):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, None, "s", "k", "r", 1) for i, t in texts], SCHEMA)


def test_exact_groups_match_whole_texts(spark):
    texts = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "a "), (7, "x" * 200_000), (8, "x" * 200_000), (9, "x" * 199_999), (None, "a"), (2, "a")]
    for keep, pick in (("smallest", min), ("largest", max)):
        got = exact_dedup.exact_groups(table(spark, texts), keep=keep).collect()
        assert len(got) == len(texts)
        for row in got:
            same = [i for i, t in texts if hashlib.sha256((t or "").encode()).hexdigest() == row.text_sha256]
            assert row.group_size == len(same)
            assert row.keep_id == pick(i for i in same if i is not None)
        assert sorted(r.doc_id for r in got if r.kept) == sorted({r.keep_id for r in got})


def test_large_group_is_sliced_and_merged(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLICE_ROWS", 5)
    texts = [(i, "same" if i % 3 else f"own {i}") for i in range(90)]
    got = exact_dedup.exact_groups(table(spark, texts)).collect()
    assert {r.group_size for r in got} == {1, 60}
    assert {r.keep_id for r in got if r.group_size == 60} == {1}
    assert sum(r.kept for r in got) == 31
    twice = [*texts, (1, "same"), (None, "same"), (None, "none"), (None, "none")]
    left = [r.doc_id for r in exact_dedup.drop_exact_copies(table(spark, twice), keep="largest").collect()]
    assert sorted(left, key=str) == sorted([*range(0, 90, 3), 89, None], key=str)


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, simhash_dedup.drop_near_copies])
def test_dropping_copies_keeps_columns_and_empty_tables(spark, drop):
    docs = table(spark, [(1, "one two three four"), (2, "one two three four"), (3, "something else entirely here"), (4, None), (5, "")])
    left = drop(docs)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]
    assert drop(docs.where("doc_id < 0")).count() == 0


def test_near_groups_link_at_three_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", 4)  # large shards are searched as several trees
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        seed = rng.getrandbits(64)
        for _ in range(12):
            values.add(seed)
            for _ in range(rng.choice((1, 2, 3, 4))):
                seed ^= 1 << rng.randrange(64)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    got = {r.node: r.root for r in component_roots(links).collect()}

    root = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a, x in zip(values, signed):
            for b, y in zip(values, signed):
                if (a ^ b).bit_count() <= 3 and root[x] > root[y]:
                    root[x], changed = root[y], True
    assert {v: got.get(v, v) for v in signed} == root


def test_fingerprint_of_short_and_odd_texts():
    assert simhash_dedup.fingerprint(" \n", 3) == 0
    assert simhash_dedup.fingerprint("One  two", 3) == simhash_dedup.fingerprint("one\ttwo", 3) != 0
    assert simhash_dedup.fingerprint("É a b c", 3) != simhash_dedup.fingerprint("é a b c", 3)
