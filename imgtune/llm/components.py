"""Connected components of a link table, by contraction with joins.

Every node adopts its smallest neighbour, links are renamed accordingly, and
links inside one node vanish; this repeats until no link is left. Nodes with
any number of links cost one row per map task, since Spark takes the minimum
before the shuffle. Nothing but the count of remaining links reaches the
Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imgtune.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), named by its smallest node."""
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("parent")), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = stored(
                labels.join(parents.withColumnsRenamed({"node": "component", "parent": "next"}), "component", "left")
                .select("node", F.coalesce("next", "component").alias("component")), "labels")
        renamed = (links.join(parents.withColumnsRenamed({"node": "a", "parent": "pa"}), "a")
                   .join(parents.withColumnsRenamed({"node": "b", "parent": "pb"}), "b")
                   .where("pa <> pb")
                   .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")))
        links = stored(renamed.distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
