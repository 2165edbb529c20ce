"""User-defined data quality rules, declared as rows of a table.

A rule has `rule_id`, `test` (its name), `kind`, `target_column` and `max_errors`. The kinds are
`not_null` for any column, `range` (`min_value`, `max_value`) for numeric columns, and
`accepted_values` (`accepted`) for string columns.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType, StringType, StructType

from vitrine.domain import FACTS
from vitrine.functions.numbers import nan_to_null
from vitrine.quality.checks import (
    Check,
    InvalidCheck,
    QualityReport,
    RowCheck,
    is_missing,
    is_not_in,
    is_outside,
    run_checks,
)


def build_rule_check(rule: Row, schema: StructType) -> Check:
    """Build a check from a rule definition, validating it against the table schema."""
    column = rule.target_column
    if column not in schema.names:
        return InvalidCheck(rule.test, f"there is no column {column!r}")
    match rule.kind, schema[column].dataType:
        case "not_null", _:
            violation = is_missing(column)
        case "range", NumericType():
            violation = is_outside(column, rule.min_value, rule.max_value)
        case "accepted_values", StringType():
            violation = is_not_in(column, rule.accepted or [])
        case kind, column_type:
            return InvalidCheck(
                rule.test, f"no kind {kind!r} for {column_type.simpleString()}"
            )
    return RowCheck(rule.test, violation, FACTS, tolerance=rule.max_errors or 0)


def run_rules(rules_df: DataFrame, df: DataFrame) -> QualityReport:
    """Run every rule on `df`. Results are numbered by `rule_id`.

    Rules are hand-written configuration used to build queries, so they are collected to the driver.
    """
    rules = sorted(nan_to_null(rules_df).collect(), key=lambda rule: rule.rule_id)
    checks = {rule.rule_id: build_rule_check(rule, df.schema) for rule in rules}
    return run_checks(df.sparkSession, checks, {FACTS: df})
