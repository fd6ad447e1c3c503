"""Connected components of a link table.

Alternates two steps until nothing changes. The large star links every node's
larger neighbours to its smallest neighbour; the small star does the same with
the node and its smaller neighbours. Both keep components intact and together
flatten them to stars in a number of rounds that grows with the logarithm of
the component size, chains included. Links never leave the executors: the
driver only sees a count and a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.documents import written


#: Links per partition: rounds on few links should not start many tasks.
PARTITION_LINKS = 200_000


def _to_smallest(links: DataFrame, parts: int) -> DataFrame:
    """(u, v, m): every link with the smallest of u and its neighbours. The
    minimum is combined before the shuffle, so a hub costs one row a task. It is
    written before the join: only then can Spark split the links of a hub."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).coalesce(parts)
    smallest = written(smallest, "smallest-neighbours")
    return links.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _large_star(links: DataFrame, parts: int) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    starred = _to_smallest(both, parts).where("v > u")
    return written(starred.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().coalesce(parts), "links")


def _small_star(links: DataFrame, parts: int) -> DataFrame:
    starred = _to_smallest(links, parts)
    members = starred.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("l"))
    return written(members.select("l.*").where("u > v").distinct().coalesce(parts), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable integer type, in any order and
    with repeats. Returns (node, component); nodes without a link to another
    node have no row. Links with a null end are ignored.
    """
    most = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = links.columns
    pairs = written(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = tuple(state)
        parts = min(most, 1 + state[0] // PARTITION_LINKS)
        pairs = _small_star(_large_star(pairs, parts), parts)
