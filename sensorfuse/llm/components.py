"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step only aggregates and joins per-node minima, so no task holds a full neighbourhood in memory. The minima are
materialized before the join so that adaptive query execution can split partitions skewed by high-degree nodes. The
number of iterations is logarithmic in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_and_read,
)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = materialize(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(src.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = F.array(
        *(
            F.struct(F.col(name).alias("id"), F.lit(int(name == "node")).alias("led"))
            for name in edges.columns
        )
    )
    degrees = (
        edges.select(F.inline(endpoints))
        .groupBy("id")
        .agg(F.sum("led").alias("led"), F.count("*").alias("links"))
    )
    return degrees.filter((F.col("led") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) rows for a two-column edge list, where root is the smallest node in the component.

    Roots have no row of their own. Each iteration writes a checkpoint to the shared directory and deletes the previous
    one.
    """
    endpoints = [F.col(name) for name in edge_list.columns]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node > root")
    checkpoint_dir = scratch_folder(edge_list.sparkSession)
    edges = write_and_read(edges, checkpoint_dir / "edges")
    while not _is_star_forest(edges):
        previous_dir = checkpoint_dir
        checkpoint_dir = scratch_folder(edge_list.sparkSession)
        with scratch_scope():
            edges = write_and_read(
                _small_star(_large_star(edges)), checkpoint_dir / "edges"
            )
        previous_dir.remove()
    return edges
