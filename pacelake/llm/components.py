"""Connected components over an edge list DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.llm.tasks import ship_package
from pacelake.operators.joins import lookup
from pacelake.workspace import write_and_read_back

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    Edge endpoints are the bigint columns ``a`` and ``b``. Each iteration hooks every node to its smallest
    neighbour, flattens the trees by pointer jumping and contracts each tree into one node. Two iterations
    at least halve the number of connected nodes. The first iteration is always distributed; once at most
    ``edges_per_task`` edges remain, the rest run in memory in a single task.
    """
    return _contract_graph(_deduplicate_edges(edges_df), edges_per_task)


def map_to_roots(df: DataFrame, components_df: DataFrame, id_col: str) -> DataFrame:
    """Replace the ids in ``id_col`` with their component roots. Unmatched ids are left unchanged."""
    roots_df = components_df.select(
        F.col("node").alias(id_col), F.col("root").alias("_root")
    )
    return (
        lookup(df, roots_df, [id_col])
        .withColumn(id_col, F.coalesce("_root", id_col))
        .drop("_root")
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    return write_and_read_back(
        edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _contract_graph(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    forest_df = _compress_paths(
        edges_df.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    )
    contracted_df = _deduplicate_edges(
        map_to_roots(map_to_roots(edges_df, forest_df, "a"), forest_df, "b")
    )
    n_edges = contracted_df.count()
    if n_edges == 0:
        return forest_df
    if n_edges <= edges_per_task:
        ship_package(contracted_df.sparkSession)
        roots_df = write_and_read_back(
            contracted_df.coalesce(1).mapInArrow(
                _find_roots_in_memory, "node bigint, root bigint"
            )
        )
    else:
        roots_df = _contract_graph(contracted_df, edges_per_task)
    return write_and_read_back(
        map_to_roots(forest_df, roots_df, "root").unionByName(roots_df)
    )


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    forest_df = write_and_read_back(forest_df)
    while True:
        updated_df = write_and_read_back(
            map_to_roots(
                forest_df.withColumn("parent", F.col("root")), forest_df, "root"
            )
        )
        forest_df = updated_df.drop("parent")
        if updated_df.filter(F.col("root") != F.col("parent")).isEmpty():
            return forest_df


def _find_roots_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]}).filter(
        nodes != nodes[root]
    )
