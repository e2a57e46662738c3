"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """(node, other, least): every pair with the least id that its node knows, itself included.

    The least ids are partial aggregates and the join splits skewed nodes, so a node with very
    many neighbours is never gathered in one task.
    """
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Give every id that occurs in ``pairs`` the smallest id it is linked to, directly or not.

    ``pairs`` has two columns of ids. Alternates two steps that keep the components but pull each
    node towards the smallest id near it: first its larger neighbours, then its smaller ones are
    linked to that id. Long chains settle in a logarithmic number of rounds. Each round is
    written to the shared work folder, so plans stay short and a lost executor costs one round.
    Null ids link nothing; an id paired only with itself, or an empty input, gives its own row or none.
    """
    a, b = (F.col(c) for c in pairs.columns)
    known = pairs.filter(a.isNotNull() & b.isNotNull())
    links = materialize(known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    signature = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _with_least(both).filter(F.col("other") >= F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _with_least(larger.distinct())
        links = materialize(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(smaller.select("node", F.col("least").alias("other")))
            .distinct(),
            "links",
        )
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if found == signature:
            return links.groupBy("node").agg(F.min("other").alias("component"))
        signature = found
