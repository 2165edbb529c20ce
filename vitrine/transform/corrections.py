"""Correct spelling variants that split one brand or category into several.

Cleaning preserves the source spelling, so these corrections are opt-in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.spelling import (
    is_within_one_edit,
    alphanumeric_key,
    deletion_hashes,
)
from vitrine.operators.joins import join_lookup
from vitrine.storage.scratch import materialize

# A value is treated as a typo only if its correction is at least this many times as frequent.
MIN_RATIO = 5

# Shorter strings are too often within one edit of each other by chance.
MIN_LETTERS = 4


def find_corrections(
    df: DataFrame, column: str, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Return each variant `spelling` in a column, with `nb_produits`, `usual_spelling` and `reason`.

    Spellings with the same letters and digits share a normalized *form*. The most frequent one is
    canonical and the others are marked `respelt`. An entire form is marked `misspelt` when it is
    one edit away from a much more frequent form with the same digits. A `usual_spelling` is never
    itself corrected.
    """
    counts_df = df.groupBy(F.col(column).alias("spelling")).agg(
        F.count("*").alias("nb_produits")
    )
    spellings_df = materialize(
        counts_df.withColumn("form", alphanumeric_key("spelling"))
    ).where("form != ''")
    forms_df = materialize(
        spellings_df.groupBy("form").agg(
            _most_frequent_value(F.col("spelling"), "nb_produits", "spelling").alias(
                "main_spelling"
            ),
            F.sum("nb_produits").alias("size"),
        )
    )
    canonical_df = forms_df.join(
        _find_misspelt_forms(forms_df, min_ratio), "form", "left"
    ).selectExpr(
        "form",
        "coalesce(meant.main_spelling, main_spelling) AS usual_spelling",
        "if(meant IS NULL, 'respelt', 'misspelt') AS reason",
    )
    corrections_df = join_lookup(spellings_df, canonical_df, ["form"]).drop("form")
    return corrections_df.where("spelling != usual_spelling")


def apply_corrections(
    df: DataFrame, column: str, corrections_df: DataFrame
) -> DataFrame:
    """Replace each spelling variant in `column` with its canonical spelling."""
    lookup_df = corrections_df.select(F.col("spelling").alias(column), "usual_spelling")
    joined_df = join_lookup(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("usual_spelling", column)).select(
        df.columns
    )


def _most_frequent_value(
    value: Column, count_column: str, tiebreak_column: str
) -> Column:
    """Aggregate to the `value` with the highest count, breaking ties by lowest `tiebreak_column`."""
    return F.min_by(value, F.struct(-F.col(count_column), tiebreak_column))


def _find_misspelt_forms(forms_df: DataFrame, min_ratio: int) -> DataFrame:
    """Return each misspelt `form`, with the row of its correction in the `meant` struct.

    Deletion hashes serve as blocking keys. A form is compared only with the most frequent form in
    each of its blocks, which avoids an all-pairs comparison.
    """
    keyed_df = materialize(
        forms_df.where(F.length("form") >= MIN_LETTERS)
        .withColumn("key", F.explode(deletion_hashes("form")))
        .withColumn("key", F.xxhash64("key", F.regexp_replace("form", r"\P{N}", "")))
    )
    candidates_df = keyed_df.groupBy("key").agg(
        _most_frequent_value(F.struct(forms_df.columns), "size", "form").alias("meant"),
        F.min("size").alias("smallest_size"),
    )
    candidates_df = candidates_df.where(
        F.col("meant.size") >= min_ratio * F.col("smallest_size")
    )
    matches_df = materialize(
        join_lookup(keyed_df, candidates_df, ["key"])
        .where(F.col("meant.size") >= min_ratio * F.col("size"))
        .where(is_within_one_edit(F.col("form"), F.col("meant.form")))
        .groupBy("form")
        .agg(
            _most_frequent_value(F.col("meant"), "meant.size", "meant.form").alias(
                "meant"
            )
        )
    )
    misspelt_df = matches_df.select(F.col("form").alias("suspect"))
    return matches_df.join(
        misspelt_df, F.col("meant.form") == F.col("suspect"), "left_anti"
    )
