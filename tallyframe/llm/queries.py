"""Runs of the text operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    exact_dedup,
    infilling,
    language_model,
    license_scan,
    line_cleaning,
    main_text,
    mixing,
    packing,
    periodic_runs,
    repeated_passages,
    simhash_dedup,
    token_counts,
    tokens,
    toxicity,
)
from tallyframe.llm.common import stored


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document names or quotes a license, and which ones."""
    docs = documents(spark, sf_dir)
    spans = license_scan.license_spans(docs)
    named = F.col("verified") & (F.col("template") < len(license_scan.NAMES))
    labels = lambda when: F.array_join(F.sort_array(F.collect_set(F.when(when, F.col("label")))), ",")
    found = spans.groupBy("doc_id").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("first_word"))).alias("first_word"),
        F.max(F.when(named, F.col("first_word"))).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("verified")).alias("labels"),
        F.least(F.max("similarity"), F.lit(1.0)).alias("score"),
    )
    counted = docs.select("doc_id", F.size(license_scan.scan_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it survives cleaning line by line."""
    checked = line_cleaning.clean_lines(line_cleaning.text_statistics(documents(spark, sf_dir)))
    failed = (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))
    return checked.select(
        "doc_id", "stats.*", failed.alias("base_failed"), (~failed & F.col("cleaning.kept")).alias("kept"),
        "cleaning.lines_removed", "cleaning.lost",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the newest document of each group stays."""
    return exact_dedup.exact_groups(documents(spark, sf_dir), keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and its source's target."""
    # Stored, so that texts are read and split once.
    sizes = stored(documents(spark, sf_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")), "document-sizes")
    scheduled = mixing.schedule(sizes, size=F.col("words"))
    return scheduled.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "times"
    )


def stored_order(docs: DataFrame) -> DataFrame:
    """Add ``position``: where each row stands in the Parquet files that the table is read from.

    Files of one table are numbered in the order of the partitions that were written.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).try_cast("long")
    return docs.select("*", (F.coalesce(part, F.lit(0)) * (1 << 40) + F.col("_metadata.row_index")).alias("position"))


def packed_pieces(docs: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Encode stored documents, cut those longer than a sequence, and pack the pieces with their tokens.

    Sequence numbers rise with the place of the documents in their files, but for the order within
    each group of pieces that is packed together.
    """
    # A document that is read several times has a key for each time.
    keyed = stored_order(docs).select(F.concat_ws("|", "position", "doc_id").alias("key"), "text")
    pieces = tokens.encode_documents(keyed, id_col="key", max_tokens=max_tokens)
    doc_id = F.regexp_extract("key", r"^\d+\|(.*)$", 1)
    pieces = pieces.select(
        F.when(F.col("key").contains("|"), doc_id).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "piece", "start", "length", "tokens", F.substring_index("key", "|", 1).cast("long").alias("position"),
    )
    return packing.pack_pieces(pieces, max_tokens, order_col="position")


def packed_sequences(spark: SparkSession, sf_dir: str, max_tokens: int = 2048) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2,048 tokens, and a checksum of its tokens."""
    pieces = tokens.encode_documents(documents(spark, sf_dir), max_tokens=max_tokens)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack_pieces(checked, max_tokens)


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps."""
    return token_counts.length_histogram(tokens.encode_documents(documents(spark, sf_dir), end_id=None).select("length"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of each document's three-word shingles, and its group within three bits."""
    groups = simhash_dedup.near_groups(documents(spark, sf_dir))
    return groups.select("doc_id", simhash_dedup.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def toxicity_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels outside the held-out quarter."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))


def toxicity_model(spark: SparkSession, sf_dir: str) -> tuple[toxicity.TextCNN, dict[str, float]]:
    """Classifier and thresholds learned from the labelled documents outside the held-out quarter."""
    return toxicity.train(documents(spark, sf_dir), toxicity_labels(spark, sf_dir))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels only measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it belongs to the held-out quarter."""
    model, _ = toxicity.fit(documents(spark, sf_dir), toxicity_labels(spark, sf_dir))
    scored = toxicity.score_documents(documents(spark, sf_dir).select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    extracted = main_text.extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fluency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the good ones, and whether it is usual for its language.

    Three quarters of the documents labelled good train the model; the rest, which it
    has not seen, set the limit of each language.  Languages without such documents use the highest limit.
    """
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    trains = F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0
    scored = language_model.perplexity(documents(spark, sf_dir).select("doc_id", "lang", "text"), good.where(trains).select("doc_id"))
    scored = scored.join(good, "doc_id", "left")
    limits = language_model.language_limits(scored.where(F.col("good") & ~trains))
    highest = limits.agg(F.max("limit").alias("highest"))
    judged = scored.join(limits, "lang", "left").join(F.broadcast(highest))
    limit = F.coalesce("limit", "highest", F.lit(float("inf")))
    return judged.select("doc_id", "lang", "perplexity", limit.alias("limit"), (F.col("perplexity") <= limit).alias("kept"))


def infilled_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of each document as a fill-in-the-middle example, and of the text restored from it."""
    examples = infilling.infill(documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "infill.*")
    restored = infilling.restore(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """The phrase that each document repeats most often in a row, and checksums of all such runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Compared as length1 * period2 > length2 * period1, which is exact; of equal ones the first stays.
    more = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    longest = F.aggregate("runs", none, lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document also stands earlier in the corpus, and a checksum of the rest."""
    cut = repeated_passages.remove_repeats(documents(spark, sf_dir))
    return cut.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
