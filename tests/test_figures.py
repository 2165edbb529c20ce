import pytest

from tests.support import assert_same_rows, collect_rows
from vitrine.analytics.reports import rank_categories, summarize_segments
from vitrine.plans.figures import GroupAggregates
from vitrine.sources.dataset import read_table
from vitrine.storage.scratch import materialize
from vitrine.transform.cleaning import clean
from vitrine.transform.enrichment import enrich
from vitrine.transform.star import build_brands, build_categories


@pytest.fixture(scope="module")
def products(spark, awkward_dir):
    return materialize(enrich(clean(read_table(spark, awkward_dir, "raw_products"))))


def test_single_scan_matches_separate_aggregations(products, either_size):
    aggregates = GroupAggregates(products)
    for actual_df, expected_df in (
        (aggregates.brands(), build_brands(products)),
        (aggregates.categories(), build_categories(products)),
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)
    for actual_df, expected_df in (
        (aggregates.category_report(), rank_categories(products)),
        (aggregates.segment_report(), summarize_segments(products)),
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert collect_rows(actual_df) == collect_rows(expected_df) != []


def test_products_without_labels_have_brands_but_no_categories(products):
    aggregates = GroupAggregates(products.drop("label"))
    assert aggregates.categories().isEmpty() and aggregates.category_report().isEmpty()
    assert_same_rows(aggregates.brands(), build_brands(products))
