"""Repeats inside and between texts, and fill-in-the-middle examples, against brute force."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import infilling, periodic_runs, queries, repeated_passages

SCHEMA = "doc_id long, text string, runs string"


def brute_repeats(rows: list[tuple[int, bytes]], span: int) -> dict[int, tuple[int, int, bytes]]:
    """Removed bytes, stretches and the rest of each text, string by string."""
    seen, result = set(), {}
    for doc, data in sorted(rows):
        gone = bytearray(len(data))
        for start in range(len(data) - span + 1):
            string = data[start : start + span]
            if string in seen:
                gone[start : start + span] = b"\1" * span
            seen.add(string)
        stretches = len([part for part in bytes(gone).split(b"\0") if part])
        result[doc] = (sum(gone), stretches, bytes(b for b, g in zip(data, gone) if not g))
    return result


def made_up_texts() -> list[str | None]:
    """Random texts that share passages, hold copies and repeat themselves."""
    pick = random.Random(5)
    text = lambda size: "".join(pick.choice("abcde fghié\n") for _ in range(size))
    passages = [text(pick.randint(60, 400)) for _ in range(6)]
    texts = [text(50).join(pick.sample(passages, pick.randint(1, 4))) for _ in range(60)]
    return [None, "", "short", " " * 700, "ab" * 400, *texts, *texts[:3], passages[0][20:], text(300) * 2, " " * 130]


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_repeated_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED_BLOCKS", crowded)
    monkeypatch.setattr(repeated_passages, "SAMPLING", 1)
    monkeypatch.setattr(repeated_passages, "CHUNK", 128)
    monkeypatch.setattr(repeated_passages, "SORTED_WINDOWS", 2000)
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    expected = brute_repeats([(i, (text or "").encode()) for i, text in rows], 100)
    assert len(found) == len(rows)
    for i, (removed, stretches, kept) in expected.items():
        row = found[i]
        assert (sum(r.length for r in row.removed), len(row.removed), bytes(row.kept)) == (removed, stretches, kept), i


def test_rows_that_share_an_id(spark):
    text, other = "one text " * 5 + "x" * 30 + "abcdefgh" * 9, "another text of the same id, long enough to matter, " * 2 + "!"
    rows = [(1, text, ""), (1, text, ""), (1, other, ""), (None, other, ""), (2, text, "")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in found)
    assert kept == sorted([(0, len(other)), (1, len(text)), (1, len(text)), (1, 0), (2, 0)])
    assert repeated_passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_runs(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    found, size = [], len(words)
    for period in range(1, size // repeats + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if end > start and length >= max(shortest, repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def looping_texts() -> list[str | None]:
    pick = random.Random(3)
    texts = [None, "", " \n ", "a " * 5, "a " * 6, "a b " * 4, "a b a " * 5 + "b", "x\xa0y " * 7]
    for _ in range(150):
        words = [pick.choice("abcd") for _ in range(pick.randint(1, 40))]
        start = pick.randrange(len(words))
        texts.append(" ".join(words[:start] + words[start:] * pick.randint(1, 6) + words[: pick.randint(0, 5)]))
    return texts


def test_runs(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK_WORDS", 300)
    texts = looping_texts()
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    summary = {r.doc_id: r for r in queries.repeated_phrases(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = b" ".join(word for k, word in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed.encode() == collapsed
        row = summary[i]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed).hexdigest()


def test_common_extensions():
    pick = random.Random(2)
    sequence = [pick.randint(1, 2) for _ in range(60)]
    tree = periodic_runs.SuffixTree(sequence)
    for one in range(60):
        for two in range(60):
            shared = 0
            while max(one, two) + shared < 60 and sequence[one + shared] == sequence[two + shared]:
                shared += 1
            if one != two:
                assert tree.common(periodic_runs.np.array([one]), periodic_runs.np.array([two]))[0] == shared


def test_infilled_texts_against_plain_slices(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, odd_dir).collect()}
    forms = set()
    for row in queries.infilled_texts(spark, odd_dir).collect():
        text, n = texts[row.doc_id], len(texts[row.doc_id])
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        one, two, plain, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
        a, b = sorted((one % (n + 1), two % (n + 1)))
        if not text or plain % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
            form, output, sizes = "plain", text, (None, None)
        elif order % 100 < 20:
            form, output, sizes = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", (a, b - a)
        else:
            form, output, sizes = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", (a, b - a)
        forms.add(form)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, *sizes)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert forms == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_cuts_fall_between_units(spark, unit):
    texts = ["", "one", " two  words\n\nthree\tlines é\n", "日本 語\n<P> mark", "a\nb <\nS> c", None]
    docs = spark.createDataFrame([(i, text * 3 if text else text, "x") for i, text in enumerate(texts * 20)], SCHEMA)
    cut = infilling.infill(docs, unit=unit, plain_percent=0)
    rows = cut.select("text", "runs", "infill.*", infilling.restore(F.col("infill.output"), F.col("infill.form")).alias("back")).collect()
    for row in rows:
        text = row.text or ""
        assert row.back == text
        counts = {"character": len(text), "word": len(text.split()), "line": len(text.splitlines())}
        assert row.n == counts[unit]
        if row.form == "psm":
            prefix, rest = row.output[3:].split("<S>")
            middle = rest.split("<M>")[1]
            count = {"character": len, "word": lambda t: len(t.split()), "line": lambda t: len(t.splitlines())}[unit]
            assert (count(prefix), count(middle)) == (row.prefix_units, row.middle_units)
