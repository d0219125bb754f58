"""Exact, level-wise (Apriori-style) mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit and would enumerate all 2**n subsets of any frequent n-item
basket, such as a formula shared by many products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from catalogflow.storage.scratch import pin


def frequent_sets(baskets: DataFrame, min_support: int, largest: int) -> DataFrame:
    """Return all itemsets of size 2 to ``largest`` with a weighted support count of at least ``min_support``.

    ``baskets`` must have a unique ``basket`` key, distinct ``items`` and a ``weight``. The result has the sorted
    ``items``, the itemset's support ``count`` and the support of each item in ``item_counts``.
    """
    frequent_items = baskets.select(explode("items").alias("item"), "weight").groupBy(
        "item"
    )
    frequent_items = frequent_items.agg(F.sum("weight").alias("count")).filter(
        col("count") >= min_support
    )
    frequent_items = pin(
        frequent_items.withColumn("code", monotonically_increasing_id())
    )
    candidates = _encode_baskets(baskets, frequent_items)

    levels = []
    for size in range(1, largest + 1):
        item_columns = [f"member_{i}" for i in range(size)]
        candidates = _extend_itemsets(candidates, item_columns[-1])
        if size > 1:
            support_counts = candidates.groupBy(*item_columns).agg(
                F.sum("weight").alias("count")
            )
            frequent_itemsets = pin(support_counts.filter(col("count") >= min_support))
            levels.append(
                frequent_itemsets.select(array(*item_columns).alias("codes"), "count")
            )
            # Apriori pruning: a superset of an infrequent itemset cannot be frequent.
            candidates = candidates.join(frequent_itemsets, item_columns, "left_semi")
    return _decode_itemsets(reduce(DataFrame.unionByName, levels), frequent_items)


def _encode_baskets(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Return each basket's ``weight`` and the sorted codes of its frequent items as ``rest``."""
    basket_items = baskets.select("basket", "weight", explode("items").alias("item"))
    codes = sort_array(collect_list("code")).alias("rest")
    return pin(
        basket_items.join(frequent_items, "item")
        .groupBy("basket", "weight")
        .agg(codes)
        .drop("basket")
    )


def _extend_itemsets(candidates: DataFrame, item_column: str) -> DataFrame:
    """Extend each candidate itemset with each remaining item in its basket, stored in ``item_column``."""
    extended_df = candidates.select("*", posexplode("rest").alias("index", item_column))
    return extended_df.withColumn(
        "rest", F.slice("rest", col("index") + 2, F.size("rest"))
    ).drop("index")


def _decode_itemsets(itemsets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    item_lookup = frequent_items.select("code", struct("item", "count").alias("member"))
    return (
        itemsets.withColumn("code", explode("codes"))
        .join(item_lookup, "code")
        .groupBy("codes", "count")
        .agg(sort_array(collect_list("member")).alias("members"))
        .select(
            col("members.item").alias("items"),
            "count",
            col("members.count").alias("item_counts"),
        )
    )
