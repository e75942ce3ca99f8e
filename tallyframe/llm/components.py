"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import stored


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as columns ``node`` and ``root``.

    ``links`` has two columns of whole numbers.  Every round ties each node's
    neighbours to the smallest of them, first the larger neighbours and then the
    smaller ones, until nothing changes; the rounds needed grow with the logarithm
    of the graph's size.  Links, not groups, are shuffled, and each round's links are
    stored, so the work survives lost executors.  Nodes that are roots themselves are not listed.
    """
    one, two = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("root")).where("node != root").distinct()
    pairs = stored(pairs, "links")
    before = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.where("node != root").distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(smaller.unionAll(smallest.toDF("node", "root")).where("node != root").distinct(), "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs
        before = state
