"""Jaccard similarity join on word shingles, using grouped prefix filtering. No false negatives.

Under a global shingle ordering, two sufficiently similar sets share a shingle in their *prefixes*.
Sets with the same prefix and size behave identically under every filter, so they are collapsed into
one *group*. Groups are equi-joined on their prefix shingles and filtered by size and position. The
remaining candidate pairs are expanded into their members and verified.

A cluster of near duplicates would still produce a quadratic number of pairs. To avoid this, each
set is first verified only against representative sets for its prefix shingles, which connects most
of a cluster in linear work. The full join then skips pairs that are already connected.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.documents import annotate, materialized, exclude_and_deduplicate
from tenderlake.llm.shingle_sets import BATCH_BYTES, ordered_shingles
from tenderlake.operators.components import connected_components
from tenderlake.operators.skew import broadcast_or_salted_join, salted_join, tiled_join
from tenderlake.sources.folders import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check whether the overlap and set sizes meet the threshold. Accepts numbers or columns."""
    return (100 + percent) * overlap >= percent * (size + other_size)


def _distinct_sets(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per `digest`, with a `node` id and its `copies`, `prefix` and `group`."""
    min_overlap = expr(f"({percent} * size + 99) DIV 100")
    # Unique shingles sort first and count towards the prefix length, but are not stored.
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
    return materialize(
        shingle_sets.filter("digest IS NOT NULL")
        .groupBy("digest", "size", "shared")
        .agg(count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "prefix": prefix})
        .withColumns({"group": xxhash64("size", "prefix"), "listed": F.size("shared")})
    )


def _prefix_entries(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per group and prefix `shingle`, with the suffix length from there as `rest`."""
    groups = nodes.groupBy("group", "size", "listed", "prefix", *extra_cols).agg(
        F.max(struct("copies", "node")).node.alias("leader"),
        F.sum("copies").alias("copies"),
    )
    entries = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    return entries.withColumn("rest", expr("bigint(listed - place)")).drop("prefix")


def _passes_size_and_position_filter(percent: int) -> Column:
    """Check whether groups `a` and `b` can match, bounding their overlap by the shorter suffix."""
    return _meets_jaccard_threshold(
        least("a.rest", "b.rest"), col("a.size"), col("b.size"), percent
    )


def _initial_candidate_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Pair each node with its group's leader and the representatives of its prefix shingles.

    These are the group with the most copies and the group with the fewest rarer shingles.
    """
    entries = _prefix_entries(nodes)
    entry = struct("leader", "size", "rest")
    by_copies = col("copies")
    by_rarity = col("rest") - col("size")
    best_entries = [
        max_by(entry, struct(primary, tiebreaker, "size", "leader"))
        for primary, tiebreaker in ((by_copies, by_rarity), (by_rarity, by_copies))
    ]
    representatives = entries.groupBy("shingle").agg(
        array_distinct(array(*best_entries)).alias("centres")
    )
    candidate_leaders = (
        salted_join(entries, representatives, ["shingle"], spread_by=["group"])
        .select(
            "group",
            entry.alias("b"),
            explode(array_append("centres", entry)).alias("a"),
        )
        .filter(_passes_size_and_position_filter(percent))
        .groupBy("group")
        .agg(collect_set("a.leader").alias("leaders"))
    )
    members = salted_join(
        nodes.select("group", "node"), candidate_leaders, ["group"], spread_by=["node"]
    )
    pairs = members.select(
        explode("leaders").alias("node"), col("node").alias("partner")
    )
    return pairs.filter("node != partner")


def _remaining_candidate_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Return all pairs of nodes in different `component`s whose groups pass the filters.

    The smaller of two groups is indexed by the shorter prefix needed to match a set of its own
    size. For each shingle, the most frequent component gets its own `side` of the join key, which
    its members never probe, so pairs within that component are never generated.
    """
    entries = materialize(_prefix_entries(nodes, "component"))
    most_frequent = F.max(struct("count", "component")).component.alias("usual")
    top_components = (
        entries.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(most_frequent, count("*").alias("components"))
        .filter("components > 1")
    )
    candidate_entries = materialize(
        salted_join(
            entries, top_components, ["shingle"], spread_by=["group", "component"]
        ).selectExpr(
            "shingle",
            "component = usual AS side",
            "struct(size, component, group, rest) AS entry",
        )
    )
    size = col("entry.size")
    index_entries = candidate_entries.filter(
        _meets_jaccard_threshold(col("entry.rest"), size, size, percent)
    )
    sides_to_probe = explode(array_distinct(array(lit(False), ~col("side"))))
    probe_entries = candidate_entries.withColumn(
        "side", sides_to_probe
    ).withColumnRenamed("entry", "b")
    group_pairs = materialize(
        tiled_join(
            index_entries.withColumnRenamed("entry", "a"),
            probe_entries,
            ["shingle", "side"],
        )
        .filter(
            expr("a.component != b.component AND a < b")
            & _passes_size_and_position_filter(percent)
        )
        .selectExpr("(a.group, a.component) AS a", "(b.group, b.component) AS b")
        .distinct()
    )
    members = nodes.select(struct("group", "component"), "node")
    left_expanded = tiled_join(group_pairs, members.toDF("a", "node"), ["a"])
    return tiled_join(left_expanded, members.toDF("b", "partner"), ["b"]).select(
        "node", "partner"
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], percent: int, every_link: bool
) -> Iterator[tuple[int, int]]:
    """Yield the verified pairs in each block. Build-side rows must precede probe-side rows."""

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    current_block, build_sets, parents = None, {}, {}
    for batch in batches:
        rows = zip(*(batch[name].to_pylist() for name in ("block", "node", "size")))
        for (block, node, size), shared, partners in zip(
            rows, batch["shared"], batch["partners"]
        ):
            if block != current_block:
                current_block, build_sets, parents = block, {}, {}
            shingles = np.sort(shared.values.to_numpy())
            if not partners.is_valid:
                build_sets[node], parents[node] = (size, shingles), node
                continue
            node_root = find_root(node) if node in parents else None
            for partner in partners.as_py():
                if not every_link and find_root(partner) == node_root:
                    continue
                other_size, other = build_sets[partner]
                overlap = np.count_nonzero(
                    shingles.take(shingles.searchsorted(other), mode="clip") == other
                )
                if _meets_jaccard_threshold(overlap, size, other_size, percent):
                    node_root = find_root(partner) if node_root is None else node_root
                    parents[find_root(partner)] = node_root
                    yield node, partner


def _verified(
    pairs: DataFrame,
    nodes: DataFrame,
    percent: int,
    blocks: int,
    every_link: bool = False,
) -> DataFrame:
    """Return all similar pairs if `every_link`, otherwise enough to form the same components.

    Sets are hash-partitioned into blocks. A node's set is sent once to each block containing any
    of its partners, rather than shuffled once per pair, and a task keeps only one block in memory.
    """

    def block_id(node_col: str) -> Column:
        return pmod(xxhash64(node_col), blocks).alias("block")

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in batched(
            _verify_candidate_pairs(batches, percent, every_link), 100_000
        ):
            yield pa.record_batch(list(np.transpose(links)), ["node", "partner"])

    shingle_sets = nodes.select("node", "size", "shared")
    probes = materialize(
        pairs.groupBy("node", block_id("partner")).agg(
            collect_set("partner").alias("partners")
        )
    )
    partner_ids = probes.select(explode("partners").alias("node")).distinct()
    build_sets = shingle_sets.join(partner_ids, "node", "left_semi").select(
        "*", block_id("node")
    )
    return materialize(
        build_sets.unionByName(
            shingle_sets.join(probes, "node"), allowMissingColumns=True
        )
        .repartition(blocks, "block")
        .sortWithinPartitions("block", col("partners").isNotNull())
        .mapInArrow(verify_partition, "node bigint, partner bigint")
    )


def _with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links.selectExpr("string(node)", "string(partner)"))
    labels = labels.selectExpr("bigint(node) AS node", "bigint(component) AS component")
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Count, per `node`, the other documents that each of its documents is linked to."""
    copy_counts = nodes.select(col("node").alias("partner"), "copies")
    symmetric_links = links.union(links.select("partner", "node"))
    neighbors = salted_join(
        symmetric_links, copy_counts, ["partner"], spread_by=["node"]
    )
    partial_counts = neighbors.select("node", "copies").union(
        nodes.selectExpr("node", "copies - 1")
    )
    return partial_counts.groupBy("node").agg(F.sum("copies").alias("n_links"))


@materialized
def _find_clusters(
    docs: DataFrame, width: int, percent: int, count_links: bool, batch_bytes: int
) -> DataFrame:
    """Return `rows`, `n_shingles` and `component_id` per `doc`, flagging cluster leaders as `leads`."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be 1 to 100 per cent."
        )
    # Sets that differ only in unique shingles and still meet the threshold have the same links.
    is_collapsible = _meets_jaccard_threshold(
        F.size("shared").cast("bigint"), col("size"), col("size"), percent
    )
    content = struct("size", "shared", when(~is_collapsible, col("doc")))
    digest = struct(
        *(xxhash64(lit(half), content).alias(half) for half in ("high", "low"))
    )
    shingle_sets = ordered_shingles(docs, width, percent, batch_bytes)
    shingle_sets = materialize(
        shingle_sets.withColumn("digest", when(col("shared").isNotNull(), digest))
    )

    nodes = _distinct_sets(shingle_sets, percent)
    blocks = math.ceil(8 * (nodes.agg(F.sum("listed")).first()[0] or 1) / batch_bytes)
    verify_pairs = partial(_verified, nodes=nodes, percent=percent, blocks=blocks)
    if count_links:
        singletons = nodes.withColumn("component", col("node"))
        links = verify_pairs(
            _remaining_candidate_pairs(singletons, percent), every_link=True
        )
        nodes = nodes.join(_link_counts(nodes, links), "node")
    else:
        links = verify_pairs(_initial_candidate_pairs(nodes, percent))
        initial_components = materialize(_with_components(nodes.drop("shared"), links))
        links = links.union(
            verify_pairs(_remaining_candidate_pairs(initial_components, percent))
        )

    count_cols = ["n_links"] if count_links else []
    doc_ref = struct("doc", "doc_id")
    first_docs = (
        shingle_sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(doc_ref).alias("first"))
    )
    labels = _with_components(nodes.select("node", "digest", *count_cols), links)
    labels = materialize(labels.join(first_docs, "digest"))
    leaders = materialize(
        labels.groupBy("component").agg(F.min("first").alias("leader"))
    )
    labels = broadcast_or_salted_join(
        labels, leaders, ["component"], spread_by=["node"]
    )
    labels = materialize(labels.select("digest", "leader", *count_cols))

    candidate_docs = shingle_sets.filter("digest IS NOT NULL")
    labelled = broadcast_or_salted_join(
        candidate_docs, labels, ["digest"], spread_by=["doc"]
    )
    leader = coalesce("leader", doc_ref)
    return labelled.unionByName(
        shingle_sets.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        "doc",
        "rows",
        (leader["doc"] == col("doc")).alias("leads"),
        col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        *(zeroifnull(name).alias(name) for name in count_cols),
    )


def with_jaccard_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    count_links: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Its shingle set holds 64-bit
    hashes of its distinct n-grams of `shingle_words` words; a shorter text is a single shingle.
    Two documents are linked if their Jaccard similarity is at least `min_percent` percent.

    `count_links` adds `n_links`, the number of other documents each is linked to. This verifies
    every pair of distinct near duplicates in a cluster, instead of about one pair per member.

    A text with no words, including null, has an empty set and no links. Duplicate rows count as
    one document. `component_id` is null only if every id in the component is null. See
    `tenderlake.llm` for other edge cases.
    """
    clusters = _find_clusters(
        docs, shingle_words, min_percent, count_links, batch_bytes
    )
    return annotate(docs, clusters.drop("rows", "leads"))


def drop_jaccard_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one unchanged row per `with_jaccard_clusters` cluster: the one with the smallest id."""
    clusters = _find_clusters(docs, shingle_words, min_percent, False, BATCH_BYTES)
    return exclude_and_deduplicate(
        docs, clusters.filter("NOT leads"), clusters.filter("leads AND rows > 1")
    )
