"""Tests for the distributed operators, with input spread across many partitions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from catalogflow.functions.sets import band_hashes, hash_items
from catalogflow.operators import joins
from catalogflow.operators.components import connected_components
from catalogflow.operators.itemsets import frequent_sets
from catalogflow.operators.joins import with_group_aggregates
from catalogflow.operators.ordering import (
    assign_dense_keys,
    with_running_totals,
    with_previous,
)
from catalogflow.operators.similarity import assign_candidate_buckets, find_similar_sets
from catalogflow.session import settings
from tests.helpers import assert_same_rows, find_connected_components


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one group holds a third of the rows and another has a null key."""
    group_key = when(col("id") % 3 == 0, -1).when(col("id") % 7 != 0, col("id") % 40)
    return spark.range(3000, numPartitions=6).withColumns(
        {"group": group_key, "amount": col("id") * 37 % 11}
    )


@pytest.mark.parametrize(
    "partitions, adaptive", [(1, "true"), (4, "false"), (16, "false")]
)
@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_and_dense_keys_match_window_functions(
    spark, skewed, partitions, adaptive, by
):
    window = Window.partitionBy(*by)
    totals = {
        "running_amount": F.sum("amount").over(window.orderBy(desc("id"))),
        "total_amount": F.sum("amount").over(window),
    }
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": adaptive,
        },
    ):
        assert_same_rows(
            with_running_totals(skewed, ["amount"], [desc("id")], by),
            skewed.withColumns(totals),
        )
        expected_keys_df = skewed.withColumn(
            "key", row_number().over(window.orderBy("id")) + 9
        )
        assert_same_rows(
            assign_dense_keys(skewed, "key", ["id"], by, start=10), expected_keys_df
        )


@pytest.mark.parametrize("period", [1, 50, 10_000])
def test_with_previous_matches_lag_across_periods(skewed, period):
    expected_df = skewed.withColumn(
        "previous", lag("amount").over(Window.partitionBy("group").orderBy("id"))
    )
    assert_same_rows(
        with_previous(skewed, col("amount"), "group", "id", floor(col("id") / period)),
        expected_df,
    )


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(2000), 2000)
    edges = [*itertools.pairwise(chain), *((-1, -leaf) for leaf in range(2, 900))]
    edges += [tuple(rng.sample(range(5000, 5400), 2)) for _ in range(200)] * 2
    labels_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, find_connected_components([], edges))
    )


def test_frequent_itemsets_respect_size_limit_for_large_basket(spark):
    baskets = [
        (0, list("abcdefghijklmnopqrstuvwxyz"), 5),
        (1, list("abc12"), 3),
        (2, list("a12"), 2),
        (3, ["3"], 9),
    ]
    support_counts = Counter()
    for (_, items, weight), size in itertools.product(baskets, (2, 3)):
        support_counts.update(
            dict.fromkeys(itertools.combinations(sorted(items), size), weight)
        )
    itemsets_df = frequent_sets(
        spark.createDataFrame(baskets, "basket long, items array<string>, weight long"),
        5,
        largest=3,
    )
    assert {tuple(items): count for items, count, _ in itemsets_df.collect()} == {
        items: count for items, count in support_counts.items() if count >= 5
    }


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    df = spark.range(60_000, numPartitions=12).withColumn(
        "group", col("id") * (col("id") % 3)
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = with_group_aggregates(df, "group", F.count("*").alias("size"))
        hot_key_rows = [
            row
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
            if row.group == 0
        ]
    assert {row.size for row in hot_key_rows} == {len(hot_key_rows)} == {20_000}
    assert max(Counter(row.task for row in hot_key_rows).values()) <= 60_000 / 12


@pytest.mark.parametrize("most_large_groups", [1, 7, 1000])
def test_group_aggregates_match_window_functions(
    skewed, monkeypatch, most_large_groups
):
    monkeypatch.setattr(joins, "LARGE_GROUP_ROWS", 10)
    monkeypatch.setattr(joins, "MOST_LARGE_GROUPS", most_large_groups)
    total = F.sum("amount")
    predicate = col("total") > 210
    expected_df = (
        skewed.dropna()
        .withColumn("total", total.over(Window.partitionBy("group")))
        .filter(predicate)
    )
    assert_same_rows(
        with_group_aggregates(skewed, "group", total.alias("total"), having=predicate),
        expected_df,
    )


def test_lsh_band_collision_rate_matches_expected_probability(spark):
    sets_df = spark.createDataFrame(
        [(list(range(9)),), (list(range(1, 10)),)], "items array<int>"
    ).coalesce(1)
    (bands_a,), (bands_b,) = sets_df.select(
        band_hashes(hash_items(col("items")), bands=4000, width=4)
    ).collect()
    assert sum(
        a == b for a, b in zip(bands_a, bands_b, strict=True)
    ) / 4000 == pytest.approx(0.8**4, abs=0.03)


def test_common_base_items_do_not_cause_all_pairs_comparison(spark):
    """Sets come in pairs that differ by one item. All other pairs have a Jaccard similarity of about 2/3."""
    pair_offset = (col("id") - col("id") % 2) * 10 + 100
    items = concat(
        sequence(lit(0), lit(15)),
        sequence(pair_offset, pair_offset + 3 + col("id") % 2),
    )
    sets_df = spark.range(6000).withColumn("items", items)
    buckets_df = assign_candidate_buckets(
        sets_df.select(col("id").alias("set"), hash_items(col("items")).alias("items")),
        0.8,
    )
    assert buckets_df.agg(F.sum("leaders")).first()[0] < 6000 * 50
    pairs = find_similar_sets(sets_df, 0.8).select("id_a", "id_b").collect()
    assert sorted(pairs) == [(i, i + 1) for i in range(0, 6000, 2)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_join_salts_hot_keys(spark, monkeypatch, how):
    """A third of the rows share one join key, another third have a null key, and AQE is disabled."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(6000, numPartitions=20).select(join_key.alias("key"))
    lookup_df = spark.range(3000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "32"}):
        joined_rows = (
            joins.join_lookup(df, lookup_df, ["key"], how)
            .select("*", spark_partition_id())
            .collect()
        )
    assert Counter(row[:2] for row in joined_rows) == Counter(
        map(tuple, df.join(lookup_df, "key", how).collect())
    )
    assert max(Counter(row[2] for row in joined_rows).values()) < 1000
