"""Runs over whole document tables against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash

from tallyframe.llm import queries


@pytest.fixture(scope="module")
def texts(spark, odd_dir) -> dict[int, tuple[str, str | None]]:
    return {r.doc_id: (r.text or "", r.source) for r in queries.documents(spark, odd_dir).collect()}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_exact_copies(spark, odd_dir, texts):
    groups = defaultdict(list)
    for doc, (text, _) in texts.items():
        groups[text].append(doc)
    found = {r.doc_id: r for r in queries.exact_copies(spark, odd_dir).collect()}
    assert found.keys() == texts.keys()
    for doc, (text, _) in texts.items():
        same, row = groups[text], found[doc]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc == max(same))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def plain_fingerprint(text: str) -> int:
    parts = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_against_all_pairs(spark, odd_dir, texts):
    prints = {doc: plain_fingerprint(text) for doc, (text, _) in texts.items()}
    smallest = {}
    for doc in sorted(prints):  # walk each group from its smallest id
        if doc in smallest:
            continue
        smallest[doc], reached = doc, [doc]
        for one in reached:
            for two in prints:
                if two not in smallest and (prints[one] ^ prints[two]).bit_count() <= 3:
                    smallest[two] = doc
                    reached.append(two)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_copies(spark, odd_dir).collect()}
    assert found == {doc: (f"{prints[doc]:016x}", smallest[doc]) for doc in prints}


def test_source_mix_meets_its_targets(spark, odd_dir, texts):
    rows = queries.source_mix(spark, odd_dir).collect()
    sizes = defaultdict(int)
    for text, source in texts.values():
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    targets, free, left = {}, set(order), float(sum(sizes.values()))
    while free:  # sources that reach three times their size leave the rest to the others
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 3 * sizes[s]}
        for source in full or free:
            targets[source] = 3.0 * sizes[source] if full else share * weights[source]
            left -= targets[source]
        free = free - full if full else set()
    taken, largest = defaultdict(int), defaultdict(int)
    assert len(rows) == len(texts)
    for row in rows:
        text, source = texts[row.doc_id]
        assert (row.size, row.source_size) == (len(words(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken <= 3 * row.size
        taken[source] += row.taken
        largest[source] = max(largest[source], row.size)
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
