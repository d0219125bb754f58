"""Tests that compare the matching jobs with brute-force reference implementations."""

import itertools
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from catalogflow.functions import sets
from catalogflow.matching import substitutes
from catalogflow.matching.formulas import similar_formula_pairs
from catalogflow.matching.identity import brand_spelling_groups, product_identity_groups
from catalogflow.matching.substitutes import (
    MAX_SUGGESTIONS,
    WEIGHTS,
    substitute_products,
)
from catalogflow.operators import joins
from catalogflow.operators.sql import (
    CLEAN_EXPORT,
    CLEAN_SNAPSHOTS,
    INGREDIENTS,
    PRODUCT_INGREDIENTS,
    SURVIVOR_ORDER,
    with_quantities,
)
from tests.awkward import make_product, make_capture, write_tables
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    collect_rows,
    run_duckdb_query,
)


def jaccard(first, second):
    return len(first & second) / len(first | second) if first | second else 0


def normalize_name(name):
    return "".join(
        char for char in name if re.match("L|Nd", unicodedata.category(char))
    )


def assert_finds_similar_formulas(spark, data_dir):
    formulas_sql = f"SELECT id, list(ingredient) AS items FROM {PRODUCT_INGREDIENTS} GROUP BY id ORDER BY id"
    formulas = [
        (row["id"], set(row["items"]))
        for row in run_duckdb_query(data_dir, formulas_sql)
        if len(row["items"]) >= 5
    ]
    expected = {
        (id_a, id_b, len(a & b), jaccard(a, b))
        for (id_a, a), (id_b, b) in itertools.combinations(formulas, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    }
    actual = [tuple(row) for row in similar_formula_pairs(spark, data_dir).collect()]
    missed = expected - set(actual)
    inexact_pairs = [pair for pair in expected if pair[3] < 1]
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert (
        inexact_pairs
        and missed <= set(inexact_pairs)
        and len(missed) <= 0.02 * len(inexact_pairs)
    )


def test_finds_similar_formulas(spark, data_dir):
    assert_finds_similar_formulas(spark, data_dir)


def test_tiling_preserves_pairs_for_heavily_duplicated_formula(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_SIDE", 7)
    base = ", ".join(f"oil {i}" for i in range(12))
    formulas = [base if i % 2 else f"{base}, extra {i // 4}" for i in range(150)]
    rows = [
        make_product(id=i, ingredients=formula) for i, formula in enumerate(formulas)
    ]
    assert_finds_similar_formulas(spark, write_tables(tmp_path, catalog_raw=rows))


def test_identity_groups_match_connected_components(spark, data_dir):
    rows = run_duckdb_query(
        data_dir,
        f"SELECT id, URL, brand, name, size FROM {CLEAN_EXPORT} WHERE id IS NOT NULL",
    )
    ids_by_key = defaultdict(list)
    for row in rows:
        url_key = (re.split("[?#]", row["URL"] or "")[0],)
        for key in (
            url_key,
            tuple(
                (row[column] or "").strip(" ").lower()
                for column in ("brand", "name", "size")
            ),
        ):
            if all(key):
                ids_by_key[key].append(row["id"])
    groups = find_connected_components([row["id"] for row in rows], ids_by_key.values())
    expected = [
        dict(id=member, group_id=min(group), group_size=len(group))
        for group in groups
        for member in group
    ]
    assert_same_rows(product_identity_groups(spark, data_dir), expected)


def assert_groups_spellings(spark, data_dir):
    def is_fuzzy_match(shorter, longer):
        if shorter == longer or len(shorter) < 6:
            return shorter == longer != ""
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    counts = Counter(
        row["brand"]
        for row in run_duckdb_query(data_dir, f"SELECT brand FROM {CLEAN_EXPORT}")
    )
    normalized = {name: normalize_name(name) for name in counts}
    edges = [
        pair
        for pair in itertools.combinations(counts, 2)
        if is_fuzzy_match(*sorted(map(normalized.get, pair), key=len))
    ]
    expected = [
        dict(
            brand_name=name,
            row_count=counts[name],
            preferred_name=preferred,
            group_size=len(group),
        )
        for group in find_connected_components(counts, edges)
        for preferred in [min(group, key=lambda name: (-counts[name], name))]
        for name in group
    ]
    assert_same_rows(brand_spelling_groups(spark, data_dir), expected)


def test_groups_brand_spellings(spark, data_dir):
    assert_groups_spellings(spark, data_dir)


def test_groups_brand_spellings_from_small_alphabet(spark, tmp_path):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("aé𐐨1²-", k=rng.randrange(6, 12))) for _ in range(400)
    ] + ["x" * 90, "x" * 91]
    assert_groups_spellings(
        spark,
        write_tables(
            tmp_path, catalog_raw=[make_product(brand=name) for name in names]
        ),
    )


def assert_suggests_top_matches_per_category(spark, data_dir):
    def min_max_ratio(first, second):
        both_valid = all(
            value and 0 < value < float("inf") for value in (first, second)
        )
        return min(first, second) / max(first, second) if both_valid else 0

    def score_pair(delisted, candidate):
        similarities = [
            jaccard(delisted[column], candidate[column])
            for column in ("formula", "words")
        ]
        similarities += [
            min_max_ratio(delisted[column], candidate[column])
            for column in ("currentPrice", "amount")
        ]
        return sum(
            value * weight for value, weight in zip(similarities, WEIGHTS.values())
        )

    latest_records_sql = f"""
        SELECT id, name, details, category, currentPrice, {INGREDIENTS} AS formula,
               pack_count * coalesce(millilitres, grams, ounces * 29.5735) AS amount,
               snapshot = (SELECT max(snapshot) FROM catalog_snapshots) AS listed
        FROM {with_quantities(CLEAN_SNAPSHOTS)}
        WHERE id IS NOT NULL AND (listed OR id NOT IN (
            SELECT id FROM catalog_snapshots QUALIFY snapshot = max(snapshot) OVER () AND id IS NOT NULL))
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot DESC, {SURVIVOR_ORDER}) = 1"""
    products = {
        row["id"]: row for row in run_duckdb_query(data_dir, latest_records_sql)
    }
    for row in products.values():
        words = re.findall(
            r"[^\W_]+", f"{row['name'] or ''} {row['details'] or ''}".lower()
        )
        row.update(
            formula=set(row["formula"] or ()),
            words=set(words),
            category=normalize_name(row["category"]),
        )
    actual_scores = defaultdict(list)
    for row in sorted(
        collect_rows(substitute_products(spark, data_dir)),
        key=lambda row: row["position"],
    ):
        assert products[row["substitute_id"]]["listed"]
        assert row["score"] == pytest.approx(
            score_pair(products[row["product_id"]], products[row["substitute_id"]])
        )
        actual_scores[row["product_id"]].append(row["score"])

    top_scores = {}
    for delisted in (row for row in products.values() if not row["listed"]):
        candidates = [
            row
            for row in products.values()
            if row["listed"] and row["category"] == delisted["category"]
        ]
        top_scores[delisted["id"]] = sorted(
            (score_pair(delisted, candidate) for candidate in candidates), reverse=True
        )[:MAX_SUGGESTIONS]
    expected_counts = {
        product_id: len(scores) for product_id, scores in top_scores.items() if scores
    }
    assert {
        product_id: len(scores) for product_id, scores in actual_scores.items()
    } == expected_counts
    assert actual_scores and all(
        scores == pytest.approx(top_scores[product_id])
        for product_id, scores in actual_scores.items()
    )


def test_substitutes_are_top_matches_in_category(spark, data_dir):
    assert_suggests_top_matches_per_category(spark, data_dir)


def test_substitutes_are_top_matches_when_category_spans_many_tiles(
    spark, tmp_path, monkeypatch
):
    def make_variant(product_id):
        family_rng = random.Random(rng.randrange(100))
        term_lists = [
            [str(int(family_rng.paretovariate(0.4))) for _ in range(14)]
            for _ in range(2)
        ]
        formula, details = (
            [term for term in terms if rng.random() < 0.9] for terms in term_lists
        )
        attributes = dict(
            ingredients=",".join(formula),
            details=" ".join(details),
            price=rng.uniform(5, 20),
        )
        return make_capture(
            24 if product_id % 8 else 0,
            id=product_id,
            category=family_rng.choice("ab"),
            **attributes,
        )

    monkeypatch.setattr(joins, "TILE_SIDE", 16)
    rng = random.Random(8)
    data_dir = write_tables(
        tmp_path, catalog_snapshots=[make_variant(i) for i in range(1000)]
    )
    assert_suggests_top_matches_per_category(spark, data_dir)


def test_many_near_duplicates_do_not_cause_partition_skew(spark, tmp_path, monkeypatch):
    original_ranked = substitutes._ranked
    max_partition_shares = []

    def record_skew_and_rank(pairs_df):
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return original_ranked(pairs_df)

    monkeypatch.setattr(joins, "TILE_SIDE", 32)
    monkeypatch.setattr(substitutes, "_ranked", record_skew_and_rank)
    rows = [
        make_capture(24 if i >= 10 else 0, id=i, price=1.0 + i) for i in range(5000)
    ]
    suggestions = substitute_products(
        spark, write_tables(tmp_path, catalog_snapshots=rows)
    ).collect()
    assert Counter(row.substitute_id for row in suggestions) == dict.fromkeys(
        range(10, 15), 10
    )
    assert max(max_partition_shares) < 0.25


def test_finds_near_duplicate_in_large_category(spark, tmp_path):
    rng = random.Random(6)
    formulas = [["water", *map(str, rng.sample(range(300), 12))] for _ in range(3000)]
    listed = [
        make_capture(24, id=i, ingredients=",".join(formula))
        for i, formula in enumerate(formulas)
    ]
    duplicates = [
        make_capture(24, id=10_000 + i, ingredients=None) for i in range(1500)
    ]
    delisted = [
        make_capture(0, id=-1 - i, ingredients=",".join(formulas[i][:-2]))
        for i in range(50)
    ]
    outlier = make_capture(0, id=-999, ingredients="unheard of")
    data_dir = write_tables(
        tmp_path, catalog_snapshots=[*listed, *duplicates, *delisted, outlier]
    )
    suggestions = collect_rows(substitute_products(spark, data_dir))
    assert len(suggestions) == 51 * MAX_SUGGESTIONS
    assert (
        sum(
            row["position"] == 1 and row["substitute_id"] == -1 - row["product_id"]
            for row in suggestions
        )
        == 50
    )


def test_ties_between_uniquely_named_duplicates_are_broken_by_lowest_id(
    spark, tmp_path
):
    rows = [
        make_capture(24 if i % 10 else 0, id=i, name=f"Dew mist {i}")
        for i in range(5000)
    ]
    suggestions = collect_rows(
        substitute_products(spark, write_tables(tmp_path, catalog_snapshots=rows))
    )
    assert Counter((row["position"], row["substitute_id"]) for row in suggestions) == {
        (position, position): 500 for position in range(1, MAX_SUGGESTIONS + 1)
    }
    assert {row["description_similarity"] for row in suggestions} == {2 / 4}


def test_pairs_outside_top_k_are_pruned_before_ranking(spark, tmp_path, monkeypatch):
    original_ranked = substitutes._ranked
    pair_counts = []
    rng = random.Random(3)

    def count_and_rank(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_ranked(pairs_df)

    def make_weakly_similar_capture(product_id):
        formula = ",".join(
            map(str, [*rng.sample(range(40), 10), *rng.sample(range(40, 400), 3)])
        )
        return make_capture(
            24 if product_id % 10 else 0,
            id=product_id,
            ingredients=formula,
            price=rng.uniform(5, 50),
        )

    monkeypatch.setattr(substitutes, "_ranked", count_and_rank)
    data_dir = write_tables(
        tmp_path,
        catalog_snapshots=[make_weakly_similar_capture(i) for i in range(1000)],
    )
    assert_suggests_top_matches_per_category(spark, data_dir)
    assert sum(pair_counts) == 100 * MAX_SUGGESTIONS


def test_blockwise_intersection_counts_are_exact(monkeypatch):
    monkeypatch.setattr(sets, "_MOST_DENSE_ITEMS", 3)
    monkeypatch.setattr(sets, "_HITS_AT_ONCE", 50)
    rng = random.Random(5)
    left, right = (
        [rng.sample(range(-9, 30), rng.randrange(12)) for _ in range(count)]
        for count in (37, 61)
    )
    blocks = sets.iter_intersection_count_blocks(
        pa.chunked_array([left]), pa.chunked_array([right[:9], right[9:]]), 8
    )
    expected = [
        [len(set(left_items) & set(right_items)) for right_items in right]
        for left_items in left
    ]
    assert [row for block in blocks for row in block.tolist()] == expected
