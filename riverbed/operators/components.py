"""Connected components of a link table by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import new_work_dir


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to the job's shared folder and read it back, which ends its lineage."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node of an undirected link table; ``component`` is the smallest node reachable.

    In each round every node takes the smallest label among its own and its neighbours',
    and then the label of that label, so that the number of rounds grows with the logarithm
    of a chain's length. Labels and links are written to shared storage, never collected.
    Links with a NULL end are ignored; an empty table gives no rows.
    """
    folder = new_work_dir(links.sparkSession, "components")
    ends = links.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    both = stored(ends.union(ends.select("b", "a")).distinct(), f"{folder}/links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("label"))
                    .select("node", F.least("node", "label").alias("label")), f"{folder}/0")
    step = 0
    while True:
        step += 1
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("label").alias("near")))
        moved = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("label").alias("old"), F.least("label", "near").alias("next")))
        target = labels.select(F.col("node").alias("next"), F.col("label").alias("after"))
        labels_next = stored(moved.join(target, "next").select("node", "old", F.col("after").alias("label")),
                             f"{folder}/{step}")
        changed = labels_next.where("label < old").limit(1).count()
        labels = labels_next.select("node", "label")
        if not changed:
            return labels.withColumnRenamed("label", "component")
