"""Connected components of a graph whose nodes are strings."""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from tenderlake.operators.skew import salted_join
from tenderlake.sources.folders import materialize

# Maximum number of edges a task holds in memory.
EDGES_PER_CHUNK = 250_000


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges. A component's root is its lowest-ranked node."""

    def rank(node: str) -> tuple[int, str]:
        digest = hashlib.blake2b(f"{seed} {node}".encode(), digest_size=7).digest()
        return int.from_bytes(digest), node

    def find(node: str) -> str:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    for chunk in batched(edges, chunk_size):
        parents = {}
        for edge in chunk:
            low_root, high_root = sorted(map(find, edge), key=rank)
            parents[high_root] = low_root
        ranks, roots = zip(*[rank(find(node)) for node in parents])
        yield pa.record_batch({"node": list(parents), "root": roots, "rank": ranks})


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of a two-column edge list with an arbitrary member of its `component`.

    Each iteration contracts the components within a chunk, then links roots that share a node.
    The graph never grows, and reseeding the ranks removes a steady fraction of its nodes per
    iteration, regardless of path length. A high-degree node costs one row per chunk, not per edge.
    """
    min_rank_root = min_by("root", struct("rank", "root")).over(
        Window.partitionBy("node")
    )
    iteration_labels = []
    for seed in count():
        contract_edges = partial(_find_local_roots, seed=seed, chunk_size=chunk_size)
        # Chunks depend on row order, so task retries may differ; materialize before shuffling.
        roots = materialize(
            edges.mapInArrow(contract_edges, "node string, root string, rank bigint")
        )
        roots = materialize(roots.withColumn("component", min_rank_root))
        iteration_labels.append(roots.select("node", "component").distinct())
        remaining_edges = roots.filter(col("root") != col("component")).select(
            "component", "root"
        )
        num_chunks = math.ceil(remaining_edges.count() / chunk_size)
        if not num_chunks:
            break
        if num_chunks == 1:
            edges = remaining_edges.repartition(1)
        else:
            # Range partitioning colocates a node's edges, which improves contraction, while
            # still splitting high-degree nodes across partitions.
            edges = remaining_edges.distinct().repartitionByRange(
                num_chunks, "component", "root"
            )

    labels = iteration_labels.pop()
    for earlier_labels in reversed(iteration_labels):
        component_mapping = labels.toDF("component", "merged_into")
        joined = salted_join(
            earlier_labels, component_mapping, ["component"], "left", spread_by=["node"]
        )
        labels = materialize(
            joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def with_component_stats(labels: DataFrame, *aggregates: Column) -> DataFrame:
    """Add the component's minimum node (`least`), `size` and extra aggregates to each node."""
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size"), *aggregates
    )
    return salted_join(labels, component_stats, ["component"], spread_by=["node"])
