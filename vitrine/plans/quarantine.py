"""Jobs that quarantine invalid rows, keeping them from consumers but available for remediation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import LookupJoin
from vitrine.quality.suite import (
    list_violations,
    standard_row_checks,
    violations_by_load,
)
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse
from vitrine.transform.cleaning import rejected

REJECTED_ROWS = "staging.rejected_rows"
VIOLATIONS = "staging.quality_violations"
PUBLISHED_FACTS = "mart.published_facts"
HELD_FACTS = "staging.held_facts"


def quarantine_rejected_rows(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the rows rejected during cleaning and return it."""
    return warehouse.store(REJECTED_ROWS, rejected(raw))


def record_violations(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the violations table with the facts failing each standard check and return it."""
    return warehouse.store(VIOLATIONS, list_violations(facts, standard_row_checks()))


def publish_sound_loads(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the loads that pass every standard check and quarantine failed loads in full.

    All loads are validated before anything is written, and both tables are overwritten. Returns
    each load's validation result, with `nb_published` counted from the published table.
    """
    load_results = materialize(violations_by_load(facts, standard_row_checks()))
    failed_loads = load_results.where("nb_bad_rows > 0").select("load_id")
    load_lookup = LookupJoin(facts, ["load_id"], failed_loads)
    warehouse.load(
        {
            PUBLISHED_FACTS: load_lookup.join(failed_loads, "left_anti").select(
                facts.columns
            ),
            HELD_FACTS: load_lookup.join(failed_loads, "left_semi").select(
                facts.columns
            ),
        }
    )
    published_by_load = warehouse.table(PUBLISHED_FACTS).read().groupBy("load_id")
    return (
        load_results.withColumn(
            "status", F.expr("if(nb_bad_rows = 0, 'published', 'held')")
        )
        .join(
            published_by_load.agg(F.count("*").alias("nb_published")), "load_id", "left"
        )
        .fillna({"nb_published": 0})
    )
