"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowform.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hooked(links: DataFrame, own: DataFrame) -> DataFrame:
    """Every link (a, b) next to ``least``, the least of a's neighbours in ``own`` and a itself."""
    least = stored(own.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "links")
    return links.join(least, "a")


def component_roots(links: DataFrame) -> DataFrame:
    """The least member of each member's component, as (``a``, ``root``); members that are roots are left out.

    ``links`` has two long columns, ``a`` and ``b``. Each round hangs all
    neighbours of a member on the least of them, first the greater ones, then
    the smaller ones, until only links to roots remain; the rounds needed grow
    with the logarithm of the longest chain. Each round is written to the
    shared checkpoint folder. No links give no rows.
    """
    forward = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = stored(forward.distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        greater = stored(_hooked(both, both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        smaller = _hooked(greater, greater)
        links = stored(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
            .union(smaller.select("a", F.col("least").alias("b"))).distinct(),
            "links",
        )
    return links.select("a", F.col("b").alias("root"))
