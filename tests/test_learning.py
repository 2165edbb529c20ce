"""Tests for the models: holdout metrics, data leakage, reproducibility and edge cases."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean, median
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.samples import export, make_product, write_dataset
from tests.support import (
    assert_same_rows,
    leaving_on_disk,
    collect_with_shuffle_bytes,
    collect_rows,
    settings,
)
from vitrine.functions.ingredients import ingredient_set
from vitrine.learning.category import suggest_categories
from vitrine.learning.examples import choose_held_out_buckets
from vitrine.learning.formula_families import (
    _find_similar_pairs,
    assign_families,
    compare_categories,
    with_family_stats,
)
from vitrine.learning.price import estimate_prices
from vitrine.learning.queries import (
    formula_group_categories,
    predict_category,
    prediction_quality,
)
from vitrine.learning.sensitive_skin import estimate_sensitive_skin
from vitrine.session import BROADCAST_BYTES, ROWS_PER_TASK, create_small_dataframe
from vitrine.storage.scratch import materialize, temporary_table
from vitrine.transform.cleaning import clean
from vitrine.transform.queries import clean_products

# (prediction function, target column, incorrect target value, prediction column)
MODELS = [
    (suggest_categories, "label", "Toner", "predicted_label"),
    (estimate_prices, "price", 999.0, "expected_price"),
    (estimate_sensitive_skin, "sensitive", 0, "probability"),
]


@pytest.fixture(scope="module")
def products(spark, data_dir):
    return materialize(clean_products(spark, data_dir))


def test_category_model_beats_majority_class_baseline(products):
    prediction = suggest_categories(products)
    rows = prediction.rows.collect()
    held_out = [row for row in rows if row.held_out]
    labelled = [row for row in rows if row.label not in ("nan", "")]
    accuracy = fmean(row.label == row.predicted_label for row in held_out)
    baseline = max(Counter(row.label for row in held_out).values()) / len(held_out)
    assert len(rows) == products.count() and set(held_out) <= set(labelled)
    assert 0.15 <= len(held_out) / len(labelled) <= 0.25
    assert {row.predicted_label for row in rows} <= {
        r.label for r in labelled if not r.held_out
    }
    assert accuracy >= 3 * baseline
    assert prediction.evaluation[2:] == pytest.approx(
        (len(held_out), accuracy, baseline)
    )


def test_predicts_every_category_with_high_cardinality_labels(spark, either_size):
    records = [
        make_product(
            label=f"L{label}",
            name=f"n{label * 15 + n}",
            ingredients=f"water, a{label}, b{label}",
        )
        for label in range(400)
        for n in range(15)
    ]
    prediction = suggest_categories(clean(export(spark, *records)))
    assert prediction.rows.select("predicted_label").distinct().count() == 400
    assert prediction.evaluation.model > 0.95


def test_quality_report_shows_each_model_beats_its_baseline(spark, data_dir, products):
    category, price, skin = prediction_quality(spark, data_dir).collect()
    assert tuple(category) == suggest_categories(products).evaluation
    assert (price.target, skin.target) == ("price", "sensitive")
    assert price.model <= 0.8 * price.baseline and skin.model >= skin.baseline + 0.2


def test_price_model_beats_median_baseline(products):
    prediction = estimate_prices(products)
    rows = prediction.rows.collect()
    median_price = median(row.price for row in rows if not row.held_out)
    error = fmean(
        abs(math.log(row.price / row.expected_price)) for row in rows if row.held_out
    )
    baseline = fmean(
        abs(math.log(row.price / median_price)) for row in rows if row.held_out
    )
    assert error <= 0.8 * baseline
    assert prediction.evaluation[3:] == pytest.approx((error, baseline), rel=0.01)


def test_sensitive_skin_model_beats_random_baseline(products):
    prediction = estimate_sensitive_skin(products)
    rows = prediction.rows.where("held_out").collect()
    assert {row.sensitive for row in rows} == {0, 1}
    pos_scores, neg_scores = (
        [row.probability for row in rows if row.sensitive == flag] for flag in (1, 0)
    )
    auc = fmean((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores)
    assert auc >= 0.7
    assert prediction.evaluation.model == pytest.approx(auc)


@pytest.mark.parametrize(("predict", "target", "wrong", "predicted"), MODELS)
def test_held_out_targets_do_not_leak_into_predictions(
    products, predict, target, wrong, predicted
):
    first_df = predict(products).rows.select("row_id", "held_out", predicted)
    joined_df = products.join(first_df, "row_id")
    splits_df = joined_df.select("brand", "name", "held_out").distinct()
    assert splits_df.count() == splits_df.drop("held_out").distinct().count()
    corrupted_df = joined_df.withColumn(
        target, F.when(F.col("held_out"), wrong).otherwise(F.col(target))
    )
    second_df = predict(
        corrupted_df.select(products.columns).repartition(3)
    ).rows.select(first_df.columns)
    assert sorted(collect_rows(first_df)) == sorted(collect_rows(second_df))


@pytest.mark.parametrize("hot_slot", [0, 150, 999])
def test_held_out_fraction_is_stable_with_skewed_bucket(hot_slot):
    sizes = dict.fromkeys(range(1000), 10) | {hot_slot: 5000}
    fraction = sum(sizes[bucket] for bucket in choose_held_out_buckets(sizes)) / sum(
        sizes.values()
    )
    assert fraction == pytest.approx(0.2, abs=0.01)


@pytest.mark.parametrize(
    ("predict", "predicted"), [(model[0], model[3]) for model in MODELS]
)
def test_every_edge_case_row_gets_a_prediction(spark, awkward_dir, predict, predicted):
    sparse_record = make_product(label=None, name="", ingredients=None, sensitive=None)
    featureless = [
        make_product(name="", ingredients=None, sensitive=n % 2, price=f"1e{99 * n}")
        for n in range(-2, 3)
    ]
    input_dfs = [
        clean(export(spark, sparse_record)),
        clean(export(spark, *featureless)),
    ]
    for products_df in [
        *input_dfs,
        clean_products(spark, awkward_dir).where("price < 1e300"),
    ]:
        values = [
            value
            for (value,) in collect_rows(predict(products_df).rows.select(predicted))
        ]
        assert len(values) == products_df.count()
        assert all(isinstance(value, str) or 0 <= value < math.inf for value in values)


def test_families_recover_synthetic_clusters_across_categories(spark):
    rng = random.Random(12)
    records = [
        make_product(
            label=rng.choice(["Cream", "Balm"]),
            price=str(10 * (cluster + 1)),
            ingredients=", ".join(
                ["water", *(f"t{cluster}-{n}" for n in rng.sample(range(10), 7))]
            ),
        )
        for cluster in rng.choices(range(4), k=400)
    ]
    short_lists = (None, "See the box", "two, only")
    ineligible = [make_product(price="1", ingredients=text) for text in short_lists]
    members_df = assign_families(clean(export(spark, *records, *ineligible)))
    families = defaultdict(set)
    for price, family_id in collect_rows(members_df.select("price", "family_id")):
        families[price].add(family_id)
    assert families.pop(1.0) == {None}
    assert [len(ids - {None}) for ids in families.values()] == [1] * 4
    assert len(set.union(*families.values())) == 4
    prices_df = compare_categories(members_df).select("categorie", "category_price")
    assert_same_rows(
        prices_df, [(label, price) for label in ("Cream", "Balm") for price in families]
    )
    assert with_family_stats(members_df).count() == members_df.count()


def test_many_disjoint_formulas_get_separate_families(spark):
    records = [
        make_product(
            name=name, ingredients=", ".join(f"i{formula}-{n}" for n in range(5))
        )
        for formula in range(1200)
        for name in "pqr"
    ]
    sizes_df = (
        assign_families(clean(export(spark, *records))).groupBy("family_id").count()
    )
    assert_same_rows(
        sizes_df, [(first_row_id, 3) for first_row_id in range(1, 3600, 3)]
    )


@pytest.mark.parametrize("nb_pairs", [300, 10_000])
def test_formulas_at_similarity_threshold_share_a_family_at_any_scale(spark, nb_pairs):
    records = [
        make_product(
            ingredients=", ".join(f"i{pair}-{n}" for n in range(start, start + 8))
        )
        for pair in range(nb_pairs)
        for start in (0, 2)
    ]
    sizes_df = (
        assign_families(clean(export(spark, *records))).groupBy("family_id").count()
    )
    assert sizes_df.where("count = 2").count() == nb_pairs


def test_similar_pairs_match_brute_force_comparison(spark, either_size):
    rng = random.Random(5)
    pools = [range(size, 2 * size) for size in (5, 8, 12, 25, 60, 85, 200)] * 40
    formulas = [
        set(rng.sample(p, rng.randint(max(3, len(p) // 2), len(p)))) for p in pools
    ]
    formulas_df = create_small_dataframe(
        spark,
        [(i, sorted(members), "") for i, members in enumerate(formulas)],
        "id bigint, members array<bigint>, name string",
    )
    expected = [
        pair
        for (left_id, a), (right_id, b) in combinations(enumerate(formulas), 2)
        if 5 * len(a & b) >= 3 * len(a | b)
        for pair in [(left_id, right_id), (right_id, left_id)]
    ]
    assert sorted(collect_rows(_find_similar_pairs(formulas_df))) == sorted(expected)


def test_families_are_not_merged_transitively(spark):
    records = [
        make_product(ingredients=", ".join(map(str, range(n, n + 20))))
        for n in range(80)
    ]
    members_df = assign_families(clean(export(spark, *records)))
    assert 3 <= members_df.select("family_id").distinct().count() < 80
    assert (
        members_df.where("similarity >= 0.4 AND abs(row_id - family_id) <= 8").count()
        == 80
    )


def test_families_are_cohesive_and_independent_of_partitioning(spark, products):
    with settings(spark, {"spark.sql.shuffle.partitions": 4}):
        members_df = assign_families(products)
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_same_rows(members_df, assign_families(products.repartition(3)))

    families = defaultdict(list)
    for family_id, ingredients in collect_rows(
        members_df.join(products, "row_id").select("family_id", ingredient_set())
    ):
        families[family_id].append(set(ingredients))
    assert max(map(len, families.values())) < 0.2 * products.count()
    assert all(len(ingredients) < 3 for ingredients in families.pop(None))
    pairs = [
        pair for formulas in families.values() for pair in combinations(formulas, 2)
    ]
    assert len(pairs) > 500 and fmean(len(a & b) / len(a | b) for a, b in pairs) > 0.7


@pytest.mark.parametrize("rows_per_task", [500, ROWS_PER_TASK.default])
def test_similarity_join_on_small_vocabulary_does_not_shuffle_dissimilar_pairs(
    spark, rows_per_task
):
    rng = random.Random(3)
    formulas = [set(rng.sample(range(40), rng.randint(3, 14))) for _ in range(3000)]
    formulas += [
        {*range(100, 100 + rng.randint(2, 4)), rng.randrange(110, 150)}
        for _ in range(150)
    ]
    formulas_df = create_small_dataframe(
        spark,
        [(i, sorted(members), "") for i, members in enumerate(formulas)],
        "id bigint, members array<bigint>, name string",
    )
    expected = [
        pair
        for (left_id, a), (right_id, b) in combinations(enumerate(formulas), 2)
        if 8 * len(a & b) >= 3 * (len(a) + len(b))
        for pair in [(left_id, right_id), (right_id, left_id)]
    ]
    with settings(spark, {ROWS_PER_TASK.key: rows_per_task}):
        rows, shuffle_bytes = collect_with_shuffle_bytes(
            spark, lambda: _find_similar_pairs(formulas_df)
        )
    assert sorted(rows) == sorted(expected)
    assert shuffle_bytes < 700 * len(formulas)


def shared_ingredient_records() -> list[dict]:
    """Return product records across many categories that all share one ingredient."""
    return [
        make_product(
            row_id=n,
            label=f"L{n % 400}",
            name=f"n{n}",
            ingredients=f"water, a{n % 400}",
        )
        for n in range(6000)
    ]


def test_quality_report_shuffle_is_bounded_with_many_categories(spark, tmp_path):
    records = shared_ingredient_records()
    data_dir = write_dataset(tmp_path, {"raw_products": records})
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: prediction_quality(spark, data_dir)
    )
    assert [row[0] for row in rows] == ["label", "price", "sensitive"] and rows[0][
        3
    ] > 0.95
    assert shuffle_bytes < 500 * len(records)


def test_family_category_comparison_does_not_shuffle_dissimilar_pairs(spark, tmp_path):
    rng = random.Random(4)
    formulas = [[f"i{n}" for n in rng.sample(range(100), 24)] for _ in range(1500)]
    records = [
        make_product(
            row_id=2 * i + offset, label=label, ingredients=", ".join(formula[offset:])
        )
        for i, formula in enumerate(formulas)
        for offset, label in enumerate(["Cream", "Balm"])
    ]
    data_dir = write_dataset(tmp_path, {"raw_products": records})
    columns = ["family_id", "categorie", "family_products", "category_products"]
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: formula_group_categories(spark, data_dir).select(columns)
    )
    expected = [
        (family_id, label, 2, 1)
        for family_id in range(0, 3000, 2)
        for label in ("Balm", "Cream")
    ]
    assert sorted(rows) == expected
    assert shuffle_bytes < 3000 * len(records)


def test_per_category_scores_are_not_shuffled(spark):
    products_df = clean(export(spark, *shared_ingredient_records()))
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: suggest_categories(products_df).rows
    )
    assert fmean(label == predicted for _, label, predicted, _ in rows) > 0.95
    assert shuffle_bytes < 500 * len(rows)


@pytest.mark.parametrize("room", [-1, 1500, BROADCAST_BYTES.default])
def test_category_predictions_match_naive_bayes_at_any_broadcast_limit(spark, room):
    rng = random.Random(8)
    token_sets = [
        {f"i{rng.randrange(90)}" for _ in range(rng.randrange(6))} for _ in range(400)
    ]
    records = [
        make_product(
            label=rng.choice([*"AABCDEFG", None]),
            brand=f"b{i}",
            name="",
            ingredients=text,
        )
        for i, text in enumerate(map(",".join, token_sets))
    ]
    with settings(spark, {BROADCAST_BYTES.key: room}):
        rows = sorted(suggest_categories(clean(export(spark, *records))).rows.collect())

    label_counts = Counter()
    token_counts = defaultdict(Counter)
    for row, tokens in zip(rows, token_sets, strict=True):
        if row.label != "nan" and not row.held_out:
            label_counts[row.label] += 1
            token_counts[row.label].update(tokens)
    vocab = set().union(*token_counts.values())

    def score(label: str, tokens: set[str]) -> float:
        total = token_counts[label].total() + 0.1 * len(vocab)
        return label_counts[label] * math.prod(
            (token_counts[label][t] + 0.1) / total for t in tokens & vocab
        )

    for row, tokens in zip(rows, token_sets):
        scores = {
            label: score(label, tokens)
            for label in label_counts
            if tokens & set(token_counts[label])
        } or label_counts
        assert scores[row.predicted_label] == pytest.approx(
            max(scores.values()), 1e-4, 0
        )


def long_ingredient_list_records() -> list[dict]:
    """Return cream and balm records in pairs with long, nearly identical ingredient lists."""
    rng = random.Random(6)
    vocab = [rng.randbytes(10).hex() for _ in range(2000)]
    formulas = [rng.sample(vocab, 60) for _ in range(1000)]
    return [
        make_product(
            row_id=n,
            label=label,
            name=f"n{n // 2}",
            ingredients=", ".join(formula[n % 2 :]),
        )
        for i, formula in enumerate(formulas)
        for n, label in enumerate(["Cream", "Balm"], 2 * i)
    ]


def test_family_category_comparison_cleans_up_intermediate_data(spark, tmp_path):
    records = long_ingredient_list_records()
    data_dir = write_dataset(tmp_path, {"raw_products": records})
    with leaving_on_disk(spark, 100 * len(records)):
        comparison_df = formula_group_categories(spark, data_dir)
    expected = [
        (family_id, label, 2)
        for family_id in range(0, 2000, 2)
        for label in ("Balm", "Cream")
    ]
    assert_same_rows(
        comparison_df.select("family_id", "categorie", "family_products"), expected
    )


def test_similarity_join_shuffles_replicated_formulas_in_batches(spark, monkeypatch):
    rng = random.Random(7)
    formulas = [rng.sample(range(5000), 60) for _ in range(1000)]
    formulas_df = create_small_dataframe(
        spark,
        [(n, formulas[n // 2][n % 2 :]) for n in range(2000)],
        "id bigint, members array<bigint>",
    )
    original_write = DataFrameWriter.parquet
    shuffle_sizes = []

    def write_and_measure(*args, **kwargs):
        shuffle_sizes.append(
            collect_with_shuffle_bytes(
                spark, lambda: original_write(*args, **kwargs) or spark.range(0)
            )[1]
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    with settings(
        spark, {ROWS_PER_TASK.key: 80_000 // spark.sparkContext.defaultParallelism}
    ):
        pairs_df = materialize(_find_similar_pairs(formulas_df))
    assert_same_rows(pairs_df, [(n, n ^ 1) for n in range(2000)])
    assert max(shuffle_sizes) < sum(shuffle_sizes) / 3


def test_duplicate_prefilter_does_not_change_cleaned_rows(
    spark, awkward_dir, either_size
):
    # Spark's hash skips nulls, so these distinct records produce a hash collision.
    flags = [{"dry": 1, "normal": None}, {"dry": None, "normal": 1}] * 2
    colliding_df = export(spark, *(make_product(**overrides) for overrides in flags))
    assert_same_rows(clean(colliding_df, screen=True).select("row_id"), [(1,), (2,)])
    actual_df, expected_df = (
        clean_products(spark, awkward_dir, screen=enabled) for enabled in (True, False)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_category_prediction_cleans_up_intermediate_data(spark, tmp_path):
    records = long_ingredient_list_records()
    data_dir = write_dataset(tmp_path, {"raw_products": records})
    with leaving_on_disk(spark, 50 * len(records)):
        predictions_df = predict_category(spark, data_dir)
    assert predictions_df.where("predicted_label IN ('Cream', 'Balm')").count() == len(
        records
    )


@pytest.mark.parametrize("room", [80_000, BROADCAST_BYTES.default])
def test_category_prediction_does_not_shuffle_ingredient_lists_or_tokens(
    spark, tmp_path, room
):
    records = long_ingredient_list_records()
    duplicates = [
        record | {"row_id": record["row_id"] + len(records)} for record in records[:20]
    ]
    data_dir = write_dataset(tmp_path, {"raw_products": records + duplicates})
    with settings(spark, {BROADCAST_BYTES.key: room}):
        rows, shuffle_bytes = collect_with_shuffle_bytes(
            spark, lambda: predict_category(spark, data_dir)
        )
    assert sorted(row[:2] for row in rows) == [
        (r["row_id"], r["label"]) for r in records
    ]
    assert shuffle_bytes < 300 * len(records)


def test_skips_token_shuffle_when_rare_tokens_cannot_change_prediction(spark, tmp_path):
    rng = random.Random(9)
    vocabs = {label: [f"{label}{n}" for n in range(800)] for label in ("Cream", "Balm")}
    records = [
        make_product(
            row_id=n,
            label=category,
            name=f"n{n}",
            ingredients=",".join(rng.sample(vocabs[category], 99)),
        )
        for n, category in enumerate([*vocabs] * 1500)
    ]
    data_dir = write_dataset(tmp_path, {"raw_products": records})
    # Ingredient tokens fit in the broadcast limit; name tokens and their per-row scores do not.
    with settings(
        spark, {BROADCAST_BYTES.key: 40_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        rows, shuffle_bytes = collect_with_shuffle_bytes(
            spark, lambda: predict_category(spark, data_dir)
        )
    assert sorted(row[::2] for row in rows) == [
        (r["row_id"], r["label"]) for r in records
    ]
    assert shuffle_bytes < 150 * len(records)


@pytest.mark.parametrize("room", [2500, 9000])
def test_rare_token_join_matches_broadcast_for_low_margin_predictions(spark, room):
    rng = random.Random(10)
    records = [
        make_product(
            label=label,
            name=" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(4))),
            brand=f"b{i}",
            ingredients=",".join(
                f"i{5 * ord(label) + rng.randrange(12)}"
                for _ in range(rng.randrange(8))
            ),
        )
        for i, label in enumerate(rng.choices("ABCDE", [30, 10, 5, 2, 1], k=900))
    ]
    products_df = materialize(clean(export(spark, *records)))
    with settings(spark, {BROADCAST_BYTES.key: room}):
        joined_df = suggest_categories(products_df).rows
    assert_same_rows(joined_df, suggest_categories(products_df).rows)


def test_category_prediction_cleans_up_model_temp_files(spark):
    temp_dir = spark.sparkContext._temp_dir
    files_before = set(os.listdir(temp_dir))
    suggest_categories(
        clean(export(spark, *(make_product(name=f"n{n}") for n in range(20))))
    )
    assert set(os.listdir(temp_dir)) <= files_before


def test_temporary_table_is_deleted_but_derived_table_remains(spark):
    with temporary_table(spark, lambda: materialize(spark.range(3))) as numbers_df:
        files = [urlparse(file).path for file in numbers_df.inputFiles()]
        doubled_df = materialize(numbers_df.selectExpr("2 * id AS id"))
        assert files and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))
    assert_same_rows(doubled_df, [(0,), (2,), (4,)])
