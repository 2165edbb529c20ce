"""Test iterative and approximate analytics against brute force, and check the main physical plans."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations
from statistics import fmean, geometric_mean

import pytest
from pyspark.sql import functions as F

from tests.samples import export, make_product
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_with_shuffle_bytes,
    collect_rows,
    settings,
)
from vitrine.analytics import ingredients, prices, queries
from vitrine.analytics.alternatives import find_alternatives
from vitrine.analytics.brands import adjust_ratings
from vitrine.analytics.tiers import fit_tiers
from vitrine.analytics.variants import find_variants, compute_price_ratios
from vitrine.session import BROADCAST_BYTES, ROWS_PER_TASK
from vitrine.storage.scratch import materialize
from vitrine.transform.cleaning import clean
from vitrine.transform.queries import clean_products


@pytest.fixture(params=["data_dir", "awkward_dir", "awkward_dir as_if_large"])
def products(request, spark):
    dataset_dir, *_ = map(request.getfixturevalue, request.param.split())
    return materialize(clean_products(spark, dataset_dir))


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_ingredients(row) -> set[str]:
    text = "" if row.ingredients in (None, "nan") else row.ingredients
    return {token.strip().lower() for token in text.split(",")} - {""}


def test_adjusted_ratings(products):
    rows = products.collect()
    global_mean = fmean(row.rank for row in rows)
    rows_by_brand = group_rows(rows, lambda row: row.brand)
    rows_by_label = group_rows(rows, lambda row: row.label)
    label_effects = dict.fromkeys(rows_by_label, 0.0)
    for _ in range(10):
        brand_effects = {
            brand: fmean(
                row.rank - global_mean - label_effects[row.label] for row in group
            )
            for brand, group in rows_by_brand.items()
        }
        label_effects = {
            label: fmean(
                row.rank - global_mean - brand_effects[row.brand] for row in group
            )
            for label, group in rows_by_label.items()
        }
    expected = [
        (
            brand,
            len(group),
            fmean(row.rank for row in group),
            global_mean + brand_effects[brand],
        )
        for brand, group in rows_by_brand.items()
    ]
    assert_same_rows(adjust_ratings(products), expected)


def reference_tiers(values: list[float]) -> dict[int, list[float]]:
    tiers, previous_tiers = (
        group_rows(values, lambda price: 1 + bisect_right([15, 40, 80], price)),
        None,
    )
    while tiers != previous_tiers:
        centroids = [
            (tier, fmean(map(math.log, members))) for tier, members in tiers.items()
        ]
        nearest_tier = {
            price: min(
                (round(abs(math.log(price) - centroid), 11), tier)
                for tier, centroid in centroids
            )[1]
            for price in values
        }
        tiers, previous_tiers = group_rows(values, nearest_tier.get), tiers
    return tiers


def test_fitted_tiers(products):
    rows = [row for row in products.collect() if math.isfinite(row.price)]
    expected = [
        (label, tier, len(members), min(members), max(members), geometric_mean(members))
        for label, group in group_rows(rows, lambda row: row.label).items()
        for tier, members in reference_tiers([row.price for row in group]).items()
    ]
    assert_same_rows(fit_tiers(products), expected)


def test_price_equidistant_from_two_centroids_gets_lower_tier(spark):
    raw_df = export(
        spark, *(make_product(price=price) for price in ("40", "80", "320"))
    )
    assert_same_rows(
        fit_tiers(clean(raw_df)).select("tier", "nb_produits"), [(3, 2), (4, 1)]
    )


def test_price_exactly_at_threshold_is_not_an_outlier(spark):
    # In floating point, 10 * 1.13 is below 11.3 and 10 * 0.113 is above 1.13.
    raw_prices = ["0.1129", "0.113", "1.13", "11.3", "11.31"]
    raw_df = export(spark, *(make_product(price=price) for price in raw_prices))
    outliers_df = prices.find_outliers(clean(raw_df)).select("price", "direction")
    assert_same_rows(outliers_df, [(0.1129, "low"), (11.31, "high")])


def test_pareto_front_keeps_ties(spark, either_size):
    front = [("5", "2"), ("5.0", "2"), ("9", "4"), ("inf", "5")]
    dominated = [("5", "1"), ("9", "3"), ("10", "4"), ("inf", "4.5")]
    raw_df = export(
        spark,
        *(make_product(price=price, rank=rank) for price, rank in front + dominated),
    )
    assert_same_rows(
        prices.find_pareto_front(clean(raw_df)).select("row_id"), zip(range(1, 5))
    )


def test_variant_requires_same_brand_base_name_and_one_word_suffix(spark, either_size):
    price_by_name = {
        "Dew Gel": "20",
        "Dew Gel Mini": "10",
        "Dew Gel, JUMBO": "40",
        "Dew Gel SPF 30": "25",
    }
    price_by_name |= {
        "Oil": "8",
        "Oil - mini": "1",
        "Oil Refill": "inf",
        "": "3",
        "Lone Mini": "2",
    }
    records = [
        make_product(name=name, price=price) for name, price in price_by_name.items()
    ]
    extra_records = [
        make_product(name="Dew Gel", price="99"),
        make_product(name="Oil Mini", brand="Other"),
    ]
    variants_df = find_variants(clean(export(spark, *records, *extra_records)))
    assert_same_rows(
        compute_price_ratios(variants_df), [("mini", 2, 0.25), ("jumbo", 1, 2.0)]
    )


def test_approximate_percentiles(products):
    rows_by_label = group_rows(products.collect(), lambda row: row.label)
    actual = collect_rows(prices.approximate_percentiles(products))
    assert len(actual) == 5 * len(rows_by_label)
    for label, percentile, size, price in actual:
        sorted_prices = sorted(row.price for row in rows_by_label[label])
        min_rank = bisect_left(sorted_prices, price) + 1
        max_rank = bisect_right(sorted_prices, price)
        tolerance = size / 100 + 1
        assert size == len(sorted_prices) and min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance


def assert_common_ingredients_are_found(products_df, **options):
    rows = products_df.collect()
    counts = Counter(name for row in rows for name in parse_ingredients(row))
    estimates = dict(
        collect_rows(ingredients.find_heavy_hitters(products_df, **options))
    )
    assert {
        name for name, n in counts.items() if n >= 0.01 * len(rows)
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.008 * len(rows)
        assert abs(estimate - counts[name]) <= 0.002 * len(rows)


def test_common_ingredients(products):
    assert_common_ingredients_are_found(products)


def test_undersized_sketches_are_resized(spark):
    long_tail_expr = (
        "array_join(transform(sequence(1, 60), n -> concat(id, '-', n)), ',')"
    )
    ingredients_expr = f"concat_ws(',', id % 97, -(id % 131) - 1, {long_tail_expr})"
    ingredients_df = spark.range(20_000).selectExpr(
        f"{ingredients_expr} AS ingredients"
    )
    assert_common_ingredients_are_found(ingredients_df, counters=8)


def brute_force_alternatives(products_df) -> set[tuple]:
    candidates = [
        (row, names)
        for row in products_df.collect()
        if len(names := parse_ingredients(row)) >= 5
    ]
    return {
        (
            product.row_id,
            alternative.row_id,
            product.price,
            alternative.price,
            similarity,
        )
        for group in group_rows(candidates, lambda entry: entry[0].label).values()
        for (product, left_set), (alternative, right_set) in permutations(group, 2)
        if (similarity := len(left_set & right_set) / len(left_set | right_set)) >= 0.8
        and product.price > alternative.price
        and product.brand != alternative.brand
    }


def test_cheaper_alternatives(products):
    expected = brute_force_alternatives(products)
    actual = collect_rows(find_alternatives(products))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected) > 0


def test_one_alternative_matches_many_near_duplicates(spark):
    rng = random.Random(6)
    base_ingredients = ", ".join(f"i{n}" for n in range(20))
    near_duplicates = [
        make_product(
            ingredients=f"{base_ingredients}, shade {n}", price=rng.choice("789")
        )
        for n in range(30_000)
    ]
    raw_df = export(
        spark,
        make_product(brand="Imitator", ingredients=base_ingredients, price="1"),
        *near_duplicates,
    )
    actual_df = find_alternatives(clean(raw_df))
    assert collect_rows(actual_df.groupBy("alternative_row_id").count()) == [
        (1, len(near_duplicates))
    ]


def test_long_ingredient_list_is_not_truncated(spark):
    names = [f"i{n % 150_000}" for n in range(200_000)]
    bridge_df = ingredients.build_bridge_table(
        export(spark, make_product(ingredients=",".join(names)))
    )
    assert collect_rows(bridge_df.selectExpr("count(*)", "max(list_place)")) == [
        (150_000, 150_000)
    ]


def test_top_products_applies_group_limit_before_shuffle(spark, data_dir):
    lines = get_physical_plan(
        queries.top_products_per_category(spark, data_dir)
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_bridge_table_adds_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(queries.ingredient_bridge(spark, data_dir))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_staging_model_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(queries.staging_clean(spark, data_dir))
    assert "PushedFilters: [IsNotNull" in plan and "fact_id" not in plan


def test_single_formula_buckets_are_shuffled_once_with_broadcast_disabled(spark):
    ingredient_lists = [
        ", ".join(f"i{formula}-{n}" for n in range(5)) for formula in range(20_000)
    ]
    alternative = make_product(
        brand="Imitator", price="1", ingredients=f"{ingredient_lists[0]}, extra"
    )
    raw_df = export(
        spark,
        alternative,
        *(make_product(ingredients=text) for text in ingredient_lists),
    )
    products_df = materialize(clean(raw_df))
    with settings(
        spark, {BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        actual, shuffle_bytes = collect_with_shuffle_bytes(
            spark, lambda: find_alternatives(products_df)
        )
    assert actual == [(2, 1, 10.0, 1.0, 5 / 6)]
    assert shuffle_bytes < 700 * len(ingredient_lists)


def test_ingredient_usage_bounds_partition_size_for_skewed_brand(spark):
    ingredient_lists = [
        ", ".join(f"i{n}" for n in range(start, start + 10)) for start in (0, 5)
    ]
    records = [
        make_product(
            brand=brand,
            name=f"n{n}",
            label=f"L{n % 3}",
            ingredients=ingredient_lists[n % 2],
        )
        for n in range(3000)
        for brand in ("Huge", f"b{n % 1000}")
    ]
    products_df = clean(export(spark, *records))
    items_df = products_df.selectExpr(
        "row_id AS id", "brand", "split(ingredients, ', ') AS items"
    )
    with settings(spark, {ROWS_PER_TASK.key: 1000}):
        actual = collect_rows(ingredients.summarize_usage(products_df))
        partition_ids = collect_rows(
            ingredients._partition_uses_by_brand(items_df).select(
                F.spark_partition_id()
            )
        )
    expected_counts = {
        f"i{n}": (6000, 1001) if 5 <= n < 10 else (3000, 501) for n in range(15)
    }
    assert sorted(actual) == sorted(
        (name, *counts, 3, 10.0, 4.0) for name, counts in expected_counts.items()
    )
    assert len(partition_ids) == 60_000 and max(Counter(partition_ids).values()) <= 5000
