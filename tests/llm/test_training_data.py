"""Mixing, token encoding, packing, toxicity and page text on small inputs."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import main_text, mixing, packing, token_counts, tokens, toxicity


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 300.0, "c": 780.0, None: 0.0})


def test_schedule_meets_targets_and_repeats_whole_documents(spark):
    rows = [(i, "w " * (1 + i % 9), ("big", "small", None)[0 if i % 10 else i % 3], i) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, "empty", 0), (600, "", "empty", 0)], "doc_id long, text string, source string, size long")
    scheduled = mixing.schedule(docs).cache()
    assert scheduled.count() == 602
    for r in scheduled.groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 9
    assert scheduled.agg(F.max("copies")).first()[0] <= 3
    mixed = mixing.training_order(scheduled)
    assert mixed.schema == docs.schema
    assert mixed.count() == scheduled.agg(F.sum("copies")).first()[0]
    again = mixing.schedule(docs.repartition(7)).select("row.doc_id", "copies", "times")
    assert sorted(map(str, again.collect())) == sorted(map(str, scheduled.select("row.doc_id", "copies", "times").collect()))
    assert mixing.schedule(docs.limit(0)).count() == 0


def test_training_time_inverts_the_weight_schedule(spark):
    for trend in (-0.5, 0.0, 0.5):
        for t in (0.0, 0.3, 1.0):
            done = (1 - trend) * t + trend * t * t
            assert spark.range(1).select(mixing.training_time(F.lit(done), F.lit(trend))).first()[0] == pytest.approx(t)


TEXTS = ["", None, "a  b", "a   b ", " x", "\n\n a", "it's  we'll\x1cy", "日本 語  é", "tab\t x", "a  b", "word " * 3000]


def test_token_ids_match_the_vocabulary_and_cut_pieces(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    pieces = tokens.encode_documents(docs, max_tokens=1000).orderBy("doc_id", "piece").collect()
    assert max(p.length for p in pieces) == 1000
    for i, text in enumerate(TEXTS):
        own = [p for p in pieces if p.doc_id == i]
        ids = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in own]).tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()


def sequences_by_length_alone(lengths, capacity):
    """Sequences that longest-first best fit opens when only tokens count."""
    room = []
    for n in sorted(lengths, reverse=True):
        best = min((r for r in room if r >= n), default=None)
        if best is None:
            best = capacity
        else:
            room.remove(best)
        room.append(best - n)
    return len(room)


def test_packing_keeps_every_capacity(spark):
    lengths = [int(x) for x in np.random.default_rng(0).integers(1, 101, 400)]
    pieces = spark.createDataFrame([(None if i == 7 else i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    free = packing.pack_pieces(pieces, 100).toPandas()
    limited = packing.pack_pieces(pieces, 100, max_documents=3).toPandas()
    assert free.sequence_id.nunique() <= sequences_by_length_alone(lengths, 100)
    assert limited.groupby("sequence_id").size().max() <= 3
    costly = packing.pack_pieces(pieces.where("length <= 70"), 100, max_attention=5000.0).toPandas()
    assert (costly.length**2).groupby(costly.sequence_id).sum().max() <= 5000
    for packed in (free, limited):
        assert sorted(packed.length) == sorted(lengths)
        for _, group in packed.sort_values("offset").groupby("sequence_id"):
            assert group.offset.tolist() == [0, *group.length.cumsum().tolist()[:-1]]
            assert group.length.sum() <= 100
    assert packing.pack_pieces(pieces.limit(0), 100).count() == 0
    with pytest.raises(ValueError):
        packing.pack_pieces(pieces, 50)


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 9]
    got = {r.length: r for r in token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "length int")).collect()}
    for limit, row in got.items():
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert row.documents_longer == sum(n > limit for n in lengths)
        assert row.quantile == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_toxicity_learns_words_and_their_forms(spark):
    rng = np.random.default_rng(5)
    words = [f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(600):
        text = rng.choice(words, 40).tolist()
        if i % 4 == 0:  # made-up insults
            text[int(rng.integers(40))] = str(rng.choice(["blorkig", "blorkisch", "blorkend"]))
        rows.append((i, " ".join(text), "xx" if i % 2 else None, int(i % 4 == 0), 0.0))
    rows += [(600, None, "xx", 0, 0.0), (601, "", None, None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, toxicity double")
    model, thresholds = toxicity.train(docs.where("doc_id < 400"), docs.select("doc_id", "toxic"))
    scores = toxicity.score_documents(docs, model).where("doc_id >= 400").toPandas()
    known = scores[scores.doc_id < 600]
    assert ((known.toxicity >= 0.3) == (known.toxic == 1)).mean() > 0.95
    left = toxicity.drop_toxic(docs, model, thresholds)
    assert left.schema == docs.schema
    assert {600, 601} <= {r.doc_id for r in left.collect()}
    empty, defaults = toxicity.train(docs.limit(0), docs.select("doc_id", "toxic"))
    assert defaults == {} and toxicity.score_documents(docs.limit(0), empty).count() == 0


def test_capped_toxicity_draw_keeps_the_base_rate_and_all_thresholds(spark):
    # Made-up texts: in "xx" nothing tells the labels apart, in "yy" one invented insult does.
    rows = [(i, "the same words each time", "xx", int(i % 10 == 0)) for i in range(2000)]
    rows += [(i, "you blorkig" if i % 10 == 0 else "you there", "yy", int(i % 10 == 0)) for i in range(2000, 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model, thresholds = toxicity.train(docs, docs.select("doc_id", "toxic"), max_rows=30)
    assert model.score(["the same words each time"])[0] < 0.25
    assert toxicity.DEFAULT_THRESHOLD not in thresholds.values() and set(thresholds) == {"xx", "yy"}
    low, high = model.score(["you there", "you blorkig"])
    assert low < thresholds["yy"] < high


PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/b">Other</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First   paragraph,<br>with a break<p>Short.<p>A last one&hellip;</article>
<section class="comments"><p>A long comment of a reader, who goes on about the article for quite some time.</p></section>
<footer>&copy; someone</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<p>" + "Long text. " * 50_000)], "page_id int, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == "A & B\n\nFirst paragraph, with a break\n\nShort.\n\nA last one…"
    assert got[2] == got[3] == "" and len(got[5]) == 11 * 50_000 - 1


TALE = "The old mill stood by the river for a long time, and everyone in the valley brought their grain to it until the flood came."
STORY = f"<article><h1>The mill</h1><p>{TALE}</p></article>"
STORY_TEXT = f"The mill\n\n{TALE}"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><meta charset=utf-8><body>{STORY}",
    f"<head><title>T</title><style>p {{}}</style>{STORY}",
    f"<body><svg viewBox='0 0 1 1'/>{STORY}<svg><title>icon</title></svg>",
    f"<body><div><button></div>{STORY}<button>Send</button>",
    f"<body><select>{STORY}",
    f"<body><svg><svg><text>inner</text></svg><text>outer</text></svg>{STORY}<script>'<button>'",
])
def test_elements_without_an_end_hide_no_article(page):
    assert main_text.main_text(page) == STORY_TEXT


@pytest.mark.parametrize("page", [
    f"<div class='has-sidebar'>{STORY}<div class='sidebar'>Ten more stories that you may like to see.</div></div>",
    f"<form id='page-form'><div class='header'>Site</div>{STORY.replace('article', 'div')}</form><footer>Some company</footer>",
    f"<div id='with-comments'><main>{STORY}</main><div class='comments'>{'I liked this story a lot. ' * 20}</div></div>",
    f"{STORY.replace('article', 'div')}<div class='sidebar'><article><p>Another story, in short.</p></article></div>",
    f"{STORY}<form><p>{'Write to us about anything that you like. ' * 9}</p></form>",
])
def test_page_wide_wrappers_are_no_furniture(page):
    assert main_text.main_text(page) == STORY_TEXT


def test_link_pages_have_no_main_text():
    links = "<nav>" + "<li><a href='/'>Another page</a>" * 9 + "</nav>"
    assert main_text.main_text(f"{links}<div class='cookie-notice'><p>{'We use cookies to run this site. ' * 9}</p></div>") == ""


def test_minimum_cut_matches_every_labelling():
    rng = np.random.default_rng(2)
    for _ in range(30):
        n = 7
        evidence = rng.normal(0, 2, n).round(2).tolist()
        edges = {(a, b): float(rng.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4}

        def cost(labels, evidence=evidence, edges=edges):
            own = sum(abs(e) for e, kept in zip(evidence, labels) if kept != (e > 0))
            return own + sum(c for (a, b), c in edges.items() if labels[a] != labels[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.content_side(evidence, edges)) == pytest.approx(best)


@pytest.mark.parametrize("junk", [
    "<span>x" * 50_000, "<div>x" * 50_000, "<a " * 100_000, "<a \">\"" * 50_000, "<button>" * 50_000, "< " * 100_000,
    "<span>" * 30_000 + "<p>x</p>" * 30_000, "<div>" * 30_000 + "</b>" * 30_000,
])
def test_long_malformed_pages_take_seconds(junk):
    start = time.monotonic()
    main_text.main_text(junk)
    assert TALE in main_text.main_text(f"{STORY}<footer>{junk}</footer>")
    assert time.monotonic() - start < 20  # minutes, if time grew with the square of the page


def test_long_article_is_kept_whole():
    page = "<article>" + f"<p>{TALE}</p>" * 30_000 + "</article><nav>" + "<li><a href='/'>Another page</a>" * 5_000 + "</nav>"
    assert main_text.main_text(page) == "\n\n".join([TALE] * 30_000)
