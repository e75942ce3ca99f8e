"""Find license notices and names in documents by diagonal voting on word k-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import LOWER, UPPER, ascii_lower, let, split_words, whole_text, window_hashes

# What stands between words: every ASCII character that is neither a letter nor a digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A text to look for.

    ``exact`` templates are short phrases of at least two words that must stand word for
    word; the others are notices of at least five words, which may be edited a little.
    """

    label: str
    text: str
    exact: bool = True


# Names whose plain occurrence already states a license.
NAMES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Further names, and the opening paragraphs of common licenses.
NOTICES = (
    Template("all-rights-reserved", "all rights reserved"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        False,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        False,
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        False,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        False,
    ),
)


def scan_words(text: Column) -> Column:
    """Words of a text with A to Z in lower case."""
    return split_words(ascii_lower(whole_text(text)), SEPARATORS)


def rolling_hashes(words: Column, widths: Iterable[int]) -> Column:
    """Hashes of the runs of words of each width, one run per word and width."""
    return let(
        F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.concat(*[window_hashes(hashes, w) for w in widths])
    )


def template_grams(templates: Iterable[Template], exact_width: int, notice_width: int) -> list[tuple]:
    """One row per word k-gram of each template, with its place in the template."""
    rows = []
    for number, template in enumerate(templates):
        text = template.text.translate(str.maketrans(UPPER, LOWER))
        words = [w for w in re.split(SEPARATORS, text) if w]
        width = exact_width if template.exact else notice_width
        if len(words) < width:
            raise ValueError(f"template {template.text!r} has fewer than {width} words")
        rows += [
            (words[i : i + width], width, number, template.label, template.exact, i, len(words))
            for i in range(len(words) - width + 1)
        ]
    return rows


def license_spans(
    docs: DataFrame,
    templates: Iterable[Template] = (*NAMES, *NOTICES),
    id_col: str = "doc_id",
    text_col: str = "text",
    notice_width: int = 5,
    min_similarity: float = 0.8,
    max_shift: int = 10,
) -> DataFrame:
    """Spans of the documents' words that hold a template.

    Every run of two words, and every run of ``notice_width``, is joined by its hash to the places
    where templates have it.  Matches on one diagonal (place in the document less
    place in the template) support the same copy; diagonals up to ``max_shift``
    words apart belong to one copy with words added or left out.  A span is
    verified when its matches cover ``min_similarity`` of the template's words and it is no
    longer than the template divided by that; exact templates need every word, on one diagonal.

    Returns ``id_col``, ``template`` (its number), ``label``, ``first_word``,
    ``n_words``, ``similarity`` and ``verified``.  Words count from 0.  Null and empty texts have no
    spans.  Rows that share an id are read as one document.  The templates are a
    list in code, so the joined table stays small and is sent to every executor.
    """
    exact_width = 2
    grams = docs.sparkSession.createDataFrame(
        template_grams(templates, exact_width, notice_width),
        "gram array<string>, width int, template int, label string, exact boolean, place int, template_words int",
    )
    widths = (exact_width, notice_width)
    own_hash = F.when(F.col("width") == exact_width, F.get(rolling_hashes(F.col("gram"), widths[:1]), F.lit(0)))
    grams = grams.withColumn("hash", own_hash.otherwise(F.get(rolling_hashes(F.col("gram"), widths[1:]), F.lit(0))))

    words = scan_words(F.col(text_col))
    hashed = docs.select(F.col(id_col).alias("id"), F.size(words).alias("n"), rolling_hashes(words, widths).alias("hashes"))
    # The runs of both widths stand one after the other, so the place in the text is the remainder.
    rolling = hashed.select("id", "n", F.posexplode_outer("hashes").alias("turn", "hash"))
    hits = rolling.join(F.broadcast(grams.drop("gram")), "hash").withColumn("at", F.col("turn") % F.col("n"))

    copy_key = ["id", "template", "label", "exact", "template_words", "width"]
    diagonals = hits.groupBy(*copy_key, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy(*copy_key).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    starts = gap.isNull() | F.col("exact") | (gap > max_shift)
    merged = (
        diagonals.withColumn("starts", starts.cast("int"))
        .withColumn("copy", F.sum("starts").over(along))
        .groupBy(*copy_key, "copy")
        .agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("width") - 1)))))
    similarity = covered / F.col("template_words")
    length = F.col("last") + F.col("width") - F.col("first")
    needed = F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(float(min_similarity)))
    return merged.select(
        F.col("id").alias(id_col),
        "template",
        "label",
        F.col("first").cast("long").alias("first_word"),
        length.cast("long").alias("n_words"),
        similarity.alias("similarity"),
        ((similarity >= needed) & (length * needed <= F.col("template_words"))).alias("verified"),
    )
