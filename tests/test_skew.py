"""Skew-handling operators return exact results and distribute hot keys across tasks."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    nullif,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tenderlake.operators import bloom, digests, sequences, similarity, skew
from tenderlake.operators.components import connected_components, with_component_stats
from tenderlake.operators.keys import with_new_ids
from tenderlake.operators.similarity import find_best_matches
from tenderlake.sources.folders import get_decoded_size, materialize
from tests.support.events import rows_read
from tests.support.graphs import best_similarities, components
from tests.support.tables import assert_same_rows, settings

pytestmark = pytest.mark.usefixtures("harsh")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: key 0 has half the rows, and every other key has five."""
    key = when(col("id") >= 1_000, floor(col("id") / 5)).otherwise(0)
    value = nullif(pmod(xxhash64("id"), lit(40)), lit(7))
    return spark.range(2_000).withColumns({"key": key, "value": value})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(300).select(
        col("id").alias("key"), F.hex("id").alias("label")
    )
    salted_df = skew.salted_join(rows, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(salted_df, rows.join(lookup_df, "key", how))


def test_hot_key_is_salted_when_lookup_exceeds_broadcast_threshold(spark, rows):
    with settings(spark, {skew.BROADCAST_SETTING: "100"}):
        joined_df = skew.broadcast_or_salted_join(
            rows, rows.groupBy("key").count(), ["key"], spread_by=["id"]
        )
    by_task = (
        joined_df.withColumn("task", spark_partition_id())
        .where("key = 0")
        .groupBy("task")
    )
    assert len(skew.find_hot_keys(rows, "key")) == 1
    assert by_task.count().agg(F.max("count")).first()[0] < 500


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 1000)",
        "array_repeat(7L, 125)",
        "named_struct('a.`b', array(array(binary(repeat('x', 1000)), NULL)))",
        "map(1, repeat('x', 1000))",
    ],
)
def test_materialized_table_reports_decoded_size_without_spark_job(
    spark, tmp_path, value
):
    # 1 MB of highly compressible data, with one null row for every non-null row.
    df = materialize(
        spark.range(2_000).selectExpr(f"if(id % 2 = 0, {value}, NULL) AS one")
    )
    with rows_read(spark, tmp_path / "log") as task_row_counts:
        for threshold, should_fit in (("1000000", False), ("1500000", True)):
            with settings(spark, {skew.BROADCAST_SETTING: threshold}):
                assert skew.fits_broadcast(df) == should_fit
    assert task_row_counts == []
    assert get_decoded_size(df) == get_decoded_size(df.select("*"))
    assert get_decoded_size(materialize(df.where("false"))) == 0


def test_size_capped_bloom_filter_has_no_false_negatives(spark):
    values_df = spark.range(30_000)
    shards_df = materialize(bloom.build_filter(values_df, "id", max_bytes=10_000))
    assert shards_df.agg(F.sum(octet_length("bitmap"))).first()[0] <= 10_000
    assert (
        bloom.probe_filter(values_df, "id", shards_df, "known").where("known").count()
        == 30_000
    )


def test_running_aggregates_match_window_functions(rows):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_max = (col("value") > col("best")).cast("int")
    aggregates = {
        "best": sequences.greatest(col("value")),
        "records": sequences.total(is_new_max),
    }
    expected = rows.withColumn("best", F.max("value").over(window))
    expected = expected.withColumn(
        "records", coalesce(F.sum(is_new_max).over(window), lit(0))
    )
    assert_same_rows(
        sequences.with_running_aggregates(rows, ["key"], ["id"], aggregates), expected
    )


def test_quantiles_are_exact(rows):
    values_by_key = rows.dropna().toPandas().groupby("key").value.apply(list)
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual = sequences.exact_quantiles(
        rows.dropna(), ["key"], "value", quantiles
    ).collect()
    assert len(actual) == len(values_by_key)
    for row in actual:
        expected = np.quantile(values_by_key[row.key], list(quantiles.values()))
        assert [row[name].value for name in quantiles] == pytest.approx(expected)


def test_digests_preserve_order_across_chunks(rows, monkeypatch):
    monkeypatch.setattr(digests, "VALUES_PER_STRETCH", 3)
    texts_df = rows.select("id", F.hex("key").alias("key"), F.hex("id").alias("text"))
    text_by_key = (
        texts_df.toPandas().sort_values("id").groupby("key").text.apply("".join)
    )
    expected = {
        key: hashlib.sha256(text.encode()).hexdigest()
        for key, text in text_by_key.items()
    }
    assert (
        dict(
            digests.compute_ordered_digests(
                texts_df, "key", "id", "text", "digest"
            ).collect()
        )
        == expected
    )


def test_new_ids_are_unused_distinct_and_independent_of_partitioning(spark):
    new_df = spark.range(100_000).select(F.hex("id").alias("name"))
    baseline_df, repartitioned_df = (
        with_new_ids(df, "id", spark.range(50), ["name"])
        for df in (new_df, new_df.repartition(7))
    )
    min_id, distinct_count = baseline_df.agg(F.min("id"), count_distinct("id")).first()
    assert min_id >= 50 and distinct_count == 100_000
    assert baseline_df.exceptAll(repartitioned_df).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    randrange = random.Random(0).randrange
    edges = [(f"path{i:03d}", f"path{i + 1:03d}") for i in range(300)]
    edges += [("hub", f"leaf{leaf}") for leaf in range(300)] + [("alone", "alone")]
    edges += [(f"n{randrange(400)}", f"n{randrange(400)}") for _ in range(300)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a string, b string").repartition(4), 60
    )
    expected = [
        {"node": node, "least": min(members), "size": len(members)}
        for node, members in components(edges).items()
    ]
    assert_same_rows(with_component_stats(labels_df).drop("component"), expected)


@pytest.mark.parametrize("subset_cost", [0.25, 1, 32])
@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_best_matches_are_exact_for_names_of_any_length(spark, threshold, subset_cost):
    rng = random.Random(0)

    def make_name(key):
        size = rng.choice([0, 1, 2, 3, 5, 8, 14, 15, 24, 25, 40, 41])
        return (
            key,
            str(rng.randrange(4)),
            [f"w{word}" for word in rng.sample(range(size + 3), size)],
        )

    probes = [make_name(key) for key in range(150)]
    candidates = [make_name(key) for key in range(40)]
    dfs = [
        spark.createDataFrame(side, "id long, owner string, words array<string>")
        for side in (probes, candidates)
    ]
    matches = find_best_matches(*dfs, threshold, subset_cost).collect()
    assert {row.id: row.similarity for row in matches} == best_similarities(
        probes, candidates, threshold
    )
    for row in matches:
        true_similarity = best_similarities(
            [probes[row.id]], [candidates[row.match_id]], threshold
        )
        assert true_similarity == {row.id: row.similarity}


def test_comparison_count_scales_at_most_linearly_with_fixed_vocabulary(
    spark, monkeypatch
):
    rng = random.Random(0)
    threshold = Fraction(3, 5)
    comparison_counts = []

    def spy_tiled_join(*args):
        pairs_df = skew.tiled_join(*args)
        comparison_counts.append(pairs_df.count())
        return pairs_df

    def make_names(count, owner):
        vocabulary = [f"w{word}" for word in range(18)]
        return [
            (key, owner, rng.sample(vocabulary, rng.randint(5, 7)))
            for key in range(count)
        ]

    monkeypatch.setattr(similarity, "tiled_join", spy_tiled_join)
    for count in (6_000, 1_000):
        sides = make_names(count // 2, "asking"), make_names(count, "offering")
        schema = "id long, owner string, words array<string>"
        with settings(spark, {skew.HOT_KEY_SETTING: str(skew.DEFAULT_HOT_KEY_ROWS)}):
            matches_df = find_best_matches(
                *(spark.createDataFrame(side, schema) for side in sides), threshold
            )
    assert comparison_counts[0] < 7 * comparison_counts[1]
    assert dict(matches_df.select("id", "similarity").collect()) == best_similarities(
        *sides, threshold
    )
