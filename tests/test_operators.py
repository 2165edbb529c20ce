"""Test skew-resistant operators against naive equivalents and check partition balance."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings
from vitrine.operators.components import connected_components
from vitrine.operators.itemsets import frequent_itemsets
from vitrine.operators.joins import LookupJoin, fits_broadcast, join_lookup
from vitrine.operators.minhash import Banding
from vitrine.operators.ordering import with_row_number, with_running_total
from vitrine.operators.pairs import join_on_mismatch, tiled_join
from vitrine.operators.shared_keys import find_duplicate_keys
from vitrine.session import BROADCAST_BYTES, ROWS_PER_TASK, create_small_dataframe


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 3 > 0 THEN 0 ELSE id % 40 END AS key"
    )
    return spark.range(600).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_size, how):
    lookup = spark.range(30).selectExpr("int(id) AS key", "id * 2 AS value")
    assert_same_rows(
        join_lookup(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    assert (
        max_partition_share(join_lookup(skewed, spark.range(40).toDF("key"), ["key"]))
        < 0.3
    )


def test_salting_supports_map_columns(spark, skewed):
    df = skewed.withColumn("tags", F.create_map("id", "id"))
    assert (
        LookupJoin(df, ["key"]).join(spark.range(40).toDF("key"), "left").count() == 600
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    wide_df = spark.range(10).selectExpr(
        "id AS key", "array(repeat('x', 1000)) AS payload"
    )
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(skewed, wide_df, ["key"])
    )
    with settings(spark, {BROADCAST_BYTES.key: 5000}):
        assert fits_broadcast(wide_df.select("key"))
        assert not fits_broadcast(wide_df)


def test_running_totals_match_window_function(skewed, either_size):
    df, weight = skewed.dropna(), F.col("id") % 7
    window = Window.partitionBy("key")
    running_total = F.sum(weight).over(window.orderBy(F.desc("id")))
    expected = df.select("*", running_total, F.sum(weight).over(window))
    actual = with_running_total(
        df, "so_far", weight, [F.desc("id")], ["key"], total="total"
    )
    assert_same_rows(actual, expected)


def test_row_numbers_follow_code_point_order(spark, either_size):
    texts = [
        "",
        " ",
        "B",
        "a",
        "\xe9",
        "\N{FULLWIDTH TILDE}",
        "\N{HERB}",
        *map(str, range(100)),
    ]
    numbered = with_row_number(
        create_small_dataframe(spark, zip(texts), "x string"), "n", ["x"]
    )
    assert_same_rows(numbered, zip(sorted(texts), range(1, len(texts) + 1)))


def test_tiled_join_matches_plain_join(skewed, either_size):
    left = skewed.where("id < 90")
    right = skewed.where("id > 540").toDF("other", "key")
    assert_same_rows(tiled_join(left, right, ["key"]), left.join(right, "key"))


def test_tiled_join_distributes_hot_key_across_partitions(skewed, as_if_large):
    left = skewed.where("id < 90")
    right = skewed.where("id > 540").toDF("other", "key")
    assert max_partition_share(tiled_join(left, right, ["key"])) < 0.3


def test_tiled_join_salts_unmatched_hot_key(spark, as_if_large):
    left = spark.range(100).selectExpr("id", "0 AS key")
    right = spark.range(1, 3).toDF("key")
    assert "_left_salt" in get_physical_plan(tiled_join(left, right, ["key"]))


def test_join_on_mismatch_matches_filtered_join(spark, either_size):
    rng = random.Random(4)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(30)]),
            n,
            rng.choice([1, 1, 1, 2, None]),
            rng.choice("xxxyz"),
        )
        for n in range(90)
    ]
    left = create_small_dataframe(spark, rows, "key int, id int, a int, b string")
    right = left.toDF("key", "id2", "a2", "b2")
    pairs = join_on_mismatch(left, right, ["key"], [("a", "a2"), ("b", "b2")])
    expected = [
        (left_id, right_id)
        for key, left_id, a, b in rows
        for key2, right_id, a2, b2 in rows
        if key == key2 and (a != a2 or a is None) and b != b2
    ]
    assert_same_rows(pairs.select("id", "id2"), expected)


def test_join_on_mismatch_avoids_cross_product_of_equal_values(spark):
    # A full cross product would take 9e10 comparisons.
    left = spark.range(300_000).selectExpr("0 AS key", "id", "id = 0 AS a")
    pairs = join_on_mismatch(
        left, left.toDF("key", "id2", "a2"), ["key"], [("a", "a2")]
    )
    assert pairs.count() == 2 * 299_999


def test_frequent_itemsets_match_brute_force(spark, either_size):
    rng = random.Random(5)
    baskets = [rng.sample("abcdefghijkl", rng.randrange(8)) for _ in range(80)]
    baskets += [list("uvwxyz")] * 40
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 9)
        for subset in combinations(sorted(basket), size)
    )
    df = create_small_dataframe(
        spark, enumerate(baskets), "id int, items array<string>"
    )
    itemsets = frequent_itemsets(df, 5)
    assert_same_rows(
        itemsets, [(list(items), n) for items, n in counts.items() if n >= 5]
    )


def test_frequent_itemsets_are_correct_across_multiple_chunks_and_bitmaps(spark):
    # Basket n holds the listed primes that divide n, so an itemset occurs once per multiple of
    # its product.
    primes, nb_baskets = (2, 3, 5, 7, 11), 5000
    divisors = f"filter(array{primes}, p -> id % p = 0)"
    baskets = spark.range(1, nb_baskets + 1, 1, 2).selectExpr(
        f"{divisors}::array<string> AS items"
    )
    expected = [
        (sorted(map(str, subset)), count)
        for length in range(1, 6)
        for subset in combinations(primes, length)
        if (count := nb_baskets // math.prod(subset)) >= 10
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        assert_same_rows(frequent_itemsets(baskets, 10, codes_per_portion=10), expected)


def test_long_frequent_basket_yields_all_subsets(spark):
    items_expr = (
        "if(id % 100 < 3, sequence(-16L, -1L), array(id))::array<string> AS items"
    )
    itemsets = frequent_itemsets(
        spark.range(1000).selectExpr(items_expr), 20
    ).distinct()
    expected = [(size, 30, math.comb(16, size)) for size in range(1, 17)]
    assert_same_rows(
        itemsets.groupBy(F.size("items"), "count").agg(F.count("*")), expected
    )


@pytest.mark.parametrize("links_per_task", [10**6, 150])
def test_connected_components_of_chain_star_and_pairs(spark, links_per_task):
    chain, star = range(-200, 200), range(1000, 1400)
    pairs = [(n, n + 1) for n in range(2000, 2020, 2)] + [(-(2**63), 2**63 - 1)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *pairs,
        *pairs,
        (7777, 7777),
    ]
    df = create_small_dataframe(
        spark, random.Random(6).sample(edges, len(edges)), "a bigint, b bigint"
    )
    with settings(spark, {ROWS_PER_TASK.key: links_per_task}):
        groups = connected_components(df).groupBy("component")
    members = groups.agg(F.sort_array(F.collect_list("node"))).drop("component")
    assert_same_rows(members, [(list(nodes),) for nodes in (chain, star, *pairs)])


@pytest.mark.parametrize("nb_sets", [0, 10**4, 10**7, 10**11])
def test_banding_bounds_false_negative_rate_at_any_scale(spark, nb_sets):
    banding = Banding.choose(nb_sets, 0.8)

    def build_buckets(start: int):
        members = F.expr(
            f"transform(sequence({start}, {start + 8}), n -> xxhash64(id, n))"
        )
        return banding.buckets(members)

    # Each pair of sets shares 8 of its 10 members (Jaccard similarity 0.8).
    nb_missed = (
        spark.range(4000)
        .where(~F.arrays_overlap(build_buckets(0), build_buckets(1)))
        .count()
    )
    assert nb_missed <= 0.01 * 4000


def test_find_duplicate_keys_returns_keys_in_multiple_rows(spark, either_size):
    rng = random.Random(2)
    rows = [
        (n, [-(2**63), *rng.sample(range(-9000, 9000), n % 9)]) for n in range(2000)
    ]
    df = create_small_dataframe(
        spark, [*rows, (-1, [])], "id bigint, keys array<bigint>"
    )
    counts = Counter(key for _, keys in rows for key in keys)
    expected = [(n, key) for n, keys in rows for key in keys if counts[key] > 1]
    assert_same_rows(find_duplicate_keys(df.repartition(7), counts.total()), expected)
    assert find_duplicate_keys(df.where("id < 0"), 0).isEmpty()
