"""Tests for history reports on small datasets with hand-calculated expected results."""

import pytest

from catalogflow.history.assortment import (
    assortment_churn,
    review_growth,
    snapshot_completeness,
)
from catalogflow.history.prices import category_price_index, snapshot_changes
from catalogflow.history.versions import dim_product_history
from tests.awkward import make_capture, write_tables


def shop(data_dir, *snapshots):
    """Write daily snapshots "1", "2", etc. to a data directory, each from a dict of product ID to column overrides."""
    rows = [
        make_capture(24 * day, snapshot=str(day), id=product_id, **overrides)
        for day, products in enumerate(snapshots, start=1)
        for product_id, overrides in products.items()
    ]
    return write_tables(data_dir, catalog_snapshots=rows)


def make_price_overrides(*prices):
    return {
        product_id: dict(price=price)
        for product_id, price in enumerate(prices)
        if price
    }


def test_completeness_distinguishes_truncated_export_from_shrinking_assortment(
    spark, tmp_path
):
    snapshots = [
        dict.fromkeys(ids, {})
        for ids in ([1, 2, 3, 4, 5], [1, 6], [1, 2, 3, 4, 6], [1, 6])
    ]
    rows = snapshot_completeness(spark, shop(tmp_path, *snapshots)).collect()
    assert sorted(rows) == [("2", 4, 3, 0.75), ("3", 2, 0, 0.0)]


def test_price_index_uses_only_matched_products(spark, tmp_path):
    """Day 2: price ratios 4 and 1 have geometric mean 2. Day 3: prices halve. Day 4: a relisted product is unmatched."""
    data_dir = shop(
        tmp_path,
        make_price_overrides(10.0, 5.0),
        make_price_overrides(40.0, 5.0, 900.0),
        make_price_overrides(None, 2.5, 450.0),
        make_price_overrides(1.0),
    )
    _, _, matched_counts, index_values = zip(
        *sorted(category_price_index(spark, data_dir).collect())
    )
    assert matched_counts == (0, 2, 2, 0) and index_values == pytest.approx(
        (100, 200, 100, 100)
    )


def test_product_history_adds_version_on_category_change_but_not_on_absence(
    spark, tmp_path
):
    soap = {1: dict(category="Soap")}
    oils = {1: dict(category="Oils")}
    history_df = dim_product_history(
        spark, shop(tmp_path, soap, {2: {}}, soap, oils, soap)
    ).filter("id = 1")
    assert sorted(history_df.drop("id", "name", "brand", "size").collect()) == [
        (1, "soap", "1", "4", False, 2),
        (2, "oils", "4", "5", False, 1),
        (3, "soap", "5", None, True, 1),
    ]


def test_snapshot_changes_reports_added_removed_and_repriced_products(spark, tmp_path):
    changes_df = snapshot_changes(
        spark,
        shop(
            tmp_path,
            make_price_overrides(1.0, 2.0, 3.0),
            make_price_overrides(1.0, 2.5, None, 4.0),
        ),
    )
    assert sorted(
        changes_df.select("id", "change", "old_price", "new_price").collect()
    ) == [
        (1, "repriced", 2.0, 2.5),
        (2, "removed", 3.0, None),
        (3, "added", None, 4.0),
    ]


def test_churn_distinguishes_relisted_from_new_products(spark, tmp_path):
    churn_df = assortment_churn(
        spark,
        shop(tmp_path, *(dict.fromkeys(ids, {}) for ids in ([1, 2], [1], [2, 3]))),
    )
    assert sorted(
        churn_df.select(
            "snapshot", "listed", "first_seen", "returned", "dropped"
        ).collect()
    ) == [
        ("1", 2, 2, 0, 0),
        ("2", 1, 0, 0, 1),
        ("3", 2, 1, 1, 1),
    ]


def test_reviews_gained_sums_only_positive_deltas(spark, tmp_path):
    snapshots = [{1: dict(number_of_reviews=count)} for count in (10, 15, 12, 14)]
    assert review_growth(spark, shop(tmp_path, *snapshots)).select(
        "snapshot_count", "reviews_gained"
    ).collect() == [(4, 7)]
