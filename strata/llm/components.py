"""Connected components of a link table, by contracting every node into its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``): the smallest node it reaches.

    Each round names a node after the smallest of itself and its neighbours and keeps only the links
    between different names. A dense group so melts into a few names at once, and the rounds end
    when no link is left.
    """
    links, names = stored(links.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        both = links.toDF("node", "other").union(links.select("b", "a"))
        step = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("name")), "names")
        if names is None:
            names = step
        else:
            later = step.toDF("name", "later")
            names = stored(names.join(later, "name", "left").select("node", F.coalesce("later", "name").alias("name")), "names")
        links = stored(links.join(step.toDF("a", "name_a"), "a").join(step.toDF("b", "name_b"), "b").where("name_a != name_b")
                       .select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return names.toDF("node", "component")
