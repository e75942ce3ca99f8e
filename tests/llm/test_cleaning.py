"""Line cleaning, license scan and language model on small texts."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from tallyframe.llm import language_model, license_scan, line_cleaning
from tallyframe.llm.common import stored

ODD = [None, "", " \n\t ", "one", "a b c", "a b c a b c", "a b a b a b a b", "x\nx\n\nx\ny #$ |", "é è\x0bü   z", "to be or not to be or not", "w " * 30_000]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id int, text string, words int")
    got = line_cleaning.text_statistics(docs)
    assert got.columns == ["doc_id", "text", "words", "stats"]
    assert {r.doc_id: tuple(r.stats) for r in got.collect()} == {i: counts(t) for i, t in enumerate(ODD)}
    assert line_cleaning.text_statistics(docs.limit(0)).count() == 0


def test_clean_lines_drops_failing_lines_then_documents(spark):
    prose = "This is a sentence that is long enough to need an end, and it has one."
    texts = [f"{prose}\nHome | News | Contact | About", "Home | News | Contact | About\nSign up for our letter", prose, None, "a### b&&& c*** d$$$"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.cleaning for r in line_cleaning.clean_lines(docs).collect()}
    assert [got[i].kept for i in range(5)] == [True, False, True, True, False]
    assert got[0].text == prose and got[0].lines_removed == 1
    assert line_cleaning.clean_lines(docs).where("cleaning.kept").count() == 3


def test_a_phrase_of_page_furniture_does_not_fail_a_long_paragraph(spark):
    paragraph = "The old mill stood by the river. " * 20 + "I wanted to read more about it once, so I went there."
    texts = [paragraph, f"{paragraph}\n(c) Mill Ltd. All rights reserved.\nClick here to read more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.cleaning for r in line_cleaning.clean_lines(docs).collect()}
    assert [(got[i].text, got[i].kept, got[i].lines_removed) for i in (0, 1)] == [(paragraph, True, 0), (paragraph, True, 2)]


def test_wrapped_sentences_and_other_scripts_stay(spark):
    sentence = "the river that runs past the old mill and the long meadow " * 5 + "ends here."
    wrapped = "\n".join(textwrap.wrap(sentence, 75))
    hindi = "यह एक लंबा वाक्य है जो नदी के किनारे खड़ी पुरानी चक्की के बारे में बहुत कुछ बताता है।"
    thai = "แม่น้ำสายนี้ไหลผ่านโรงสีเก่าและทุ่งหญ้ายาวซึ่งอยู่ใกล้กับหมู่บ้านของเราตั้งแต่นานมาแล้ว"
    loose = "a row of words without any end " * 3
    texts = [wrapped, hindi, thai, f"{loose}\n \n{wrapped}", f"{wrapped}\n{loose}", f"{loose}\nClick here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.cleaning for r in line_cleaning.clean_lines(docs).collect()}
    assert [got[i].text for i in range(6)] == [wrapped, hindi, thai, f" \n{wrapped}", wrapped, ""]


def test_license_phrases_and_edited_notices(spark):
    notice = next(t.text for t in license_scan.NOTICES if t.label == "bsd" and not t.exact)
    words = notice.split()
    edited = " ".join(words[:9] + ["really"] + words[9:])
    texts = ["the MIT License, mit license", "Apache\nLICENSE", f"intro {edited} outro", " ".join(words[:8]), None, "", "mit licensed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = [r for r in license_scan.license_spans(docs).collect() if r.verified]
    assert sorted((r.doc_id, r.label, r.first_word) for r in spans) == [(0, "mit", 1), (0, "mit", 3), (1, "apache", 0), (2, "bsd", 1)]
    assert license_scan.license_spans(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        license_scan.license_spans(docs, [license_scan.Template("x", "word")])


@pytest.mark.parametrize("block_words", [100, 1_000_000])
def test_perplexity_matches_formula_and_ranks_noise_last(spark, monkeypatch, block_words):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    trusted = [" ".join(rng.choices(words, weights=range(30, 0, -1), k=40)) for _ in range(40)]
    texts = [trusted[0], "w0 w1 w2", "w3 unseen w4", "@@ !! ##", "", None]
    # Columns named like the model's own, and ids that several rows share.
    rows = [(i, t, None, i, "x") for i, t in enumerate(texts)] + [(0, t, True, -1, "x") for t in trusted]
    docs = spark.createDataFrame(rows, "doc_id int, text string, trusted boolean, block int, perplexity string")
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    scored = language_model.perplexity(docs)
    assert scored.count() == len(rows) and language_model.perplexity(docs.limit(0)).count() == 0
    assert language_model.perplexity(docs.where("trusted is null")).where("perplexity > 0").count() == len(texts)
    got = {r.block: r.perplexity for r in scored.where("block >= 0").collect()}

    pairs = Counter()
    for t in trusted:
        marked = ["<s>", *t.split(), "</s>"]
        pairs.update(zip(marked, marked[1:]))
    cut = lambda values: [0.0, *steps(Counter(values))]

    def steps(n):
        y = n[1] / max(n[1] + 2 * n[2], 1)
        return [min(max(i - (i + 1) * y * n[i + 1] / max(n[i], 1), 0.1), i - 0.1) for i in (1, 2, 3)]

    kinds = Counter(w for _, w in pairs)
    d, e = cut(pairs.values()), cut(kinds.values())
    total = sum(kinds.values())
    unknown = sum(e[min(k, 3)] for k in kinds.values()) / total / (len(kinds) + 1)
    after = Counter()
    spare = Counter()
    for (v, _), c in pairs.items():
        after[v] += c
        spare[v] += d[min(c, 3)]

    def chance(v, w):
        lower = unknown + ((kinds[w] - e[min(kinds[w], 3)]) / total if w in kinds else 0)
        if v not in after:
            return lower
        c = pairs[v, w]
        return max(c - d[min(c, 3)], 0) / after[v] + spare[v] / after[v] * lower

    for i, t in enumerate(texts):
        marked = ["<s>", *(t or "").split(), "</s>"]
        logs = [math.log(chance(v, w)) for v, w in zip(marked, marked[1:])]
        assert got[i] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-3)
    assert got[3] > got[2] > got[0]


def test_trusted_texts_by_id_without_shuffling_texts(spark, monkeypatch):
    texts = ["a b a c", "a b", "b c a", None, "d", "a b"]
    # The trusted ids name one document twice, one that several rows share, and one that is missing.
    rows = [(i, t) for i, t in zip([1, 2, 3, 4, None, 2], texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "doc_id int")
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 8)
    got = language_model.perplexity(docs, ids)
    marked = [(i, t, i in (1, 2)) for i, t in rows] + [(-1, texts[0], True)]
    want = language_model.perplexity(spark.createDataFrame(marked, "doc_id int, text string, trusted boolean"))
    values = lambda df: sorted((r.doc_id or 0, round(r.perplexity, 5)) for r in df.collect() if r.doc_id != -1)
    assert got.columns == ["doc_id", "perplexity"] and values(got) == values(want)

    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for f in files.getAllFiles().mkString("|").split("|") if (name := f.rsplit("/", 1)[-1]).startswith("shuffle_")}
    before = shuffled()
    stored(docs.repartition(3, "doc_id"), "test-freed", free_shuffles=True)
    assert shuffled() <= before
    stored(docs.repartition(3, "doc_id"), "test-kept")
    assert shuffled() - before
