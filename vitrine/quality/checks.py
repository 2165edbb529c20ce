"""Declarative data quality checks. Row checks on a table are batched, up to 500 per scan.

NaN is treated as null, and nulls only violate `not_null` checks.
"""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.domain import FACTS
from vitrine.functions.numbers import nan_to_null
from vitrine.functions.text import sql_name
from vitrine.session import create_small_dataframe

log = logging.getLogger(__name__)

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_CHECKS_PER_SCAN = 500


def is_missing(column: str) -> Column:
    """Return a violation predicate that matches null values."""
    return F.isnull(sql_name(column))


def is_outside(
    column: str, low: float | None = None, high: float | None = None
) -> Column:
    """Return a violation predicate for values below `low` or above `high`. None means unbounded."""
    value = F.col(sql_name(column))
    return (value < F.lit(low)) | (value > F.lit(high))


def is_not_in(column: str, accepted_values: Iterable) -> Column:
    """Return a violation predicate for non-null values that are not in `accepted_values`."""
    value = F.col(sql_name(column))
    return value.isNotNull() & ~value.isin(
        [item for item in accepted_values if item is not None]
    )


def violates_implication(condition: Column, requirement: Column) -> Column:
    """Return a violation predicate for rows where `condition` is true and `requirement` false."""
    return condition & ~requirement


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A check that counts the rows of `table` matching the `violation` predicate."""

    name: str
    violation: Column
    table: str = FACTS
    tolerance: int = 0


@dataclass(frozen=True, eq=False)
class QueryCheck:
    """A check that counts errors with a custom function, which receives tables keyed by name."""

    name: str
    count_errors: Callable[[Mapping[str, DataFrame]], int]
    tolerance: int = 0


@dataclass(frozen=True, eq=False)
class InvalidCheck:
    """A placeholder that represents an invalid rule definition in the report."""

    name: str
    problem: str


Check = RowCheck | QueryCheck | InvalidCheck


def not_empty(table: str) -> QueryCheck:
    """Build a check that reports one error if `table` is empty."""
    return QueryCheck(
        f"not_empty: {table}", lambda tables: int(tables[table].isEmpty())
    )


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. If it could not run, `status` is ERROR and `nb_errors` is -1."""

    number: int
    name: str
    status: str
    nb_errors: int


class QualityGateError(RuntimeError):
    """Raised when the quality gate fails. `report` holds the results of all checks."""

    def __init__(self, report: "QualityReport", blocking: Sequence[CheckResult]):
        details = "; ".join(
            f"{r.name} ({r.status}, {r.nb_errors} errors)" for r in blocking
        )
        super().__init__(
            f"{len(blocking)} of {len(report.results)} checks did not pass: {details}"
        )
        self.report = report


@dataclass(frozen=True)
class QualityReport:
    """The check results from a single data quality run."""

    spark: SparkSession
    results: tuple[CheckResult, ...]

    def having(self, *statuses: str) -> list[CheckResult]:
        """Return the results with any of the given statuses."""
        return [result for result in self.results if result.status in statuses]

    @property
    def succeeded(self) -> bool:
        """Whether no check failed. An ERROR lowers the pass rate but is not a failure."""
        return not self.having(FAIL)

    @property
    def pass_rate(self) -> float | None:
        """The percentage of checks that passed, rounded half to even to one decimal place."""
        if not self.results:
            return None
        return float(
            round(Fraction(100 * len(self.having(PASS)), len(self.results)), 1)
        )

    def enforce(self, *, strict: bool = False) -> None:
        """Raise `QualityGateError` on any FAIL and, if `strict`, on any ERROR too."""
        passed_count = len(self.having(PASS))
        log.info(
            "%d of %d checks pass (%s%%)",
            passed_count,
            len(self.results),
            self.pass_rate,
        )
        if blocking := self.having(FAIL, ERROR) if strict else self.having(FAIL):
            raise QualityGateError(self, blocking)

    def details(self, id_column: str = "test_no") -> DataFrame:
        """Return one result row per check."""
        rows = [(r.number, r.name, r.status, r.nb_errors) for r in self.results]
        ddl = f"{id_column} bigint, test string, statut string, nb_erreurs bigint"
        return create_small_dataframe(self.spark, rows, ddl)

    def summary(self) -> DataFrame:
        """Return a single row with the totals, pass rate, failed check numbers and success flag."""
        counts = [len(self.having(status)) for status in (PASS, FAIL, ERROR)]
        failed_numbers = ",".join(
            map(str, sorted(result.number for result in self.having(FAIL)))
        )
        return create_small_dataframe(
            self.spark,
            [
                (
                    len(self.results),
                    *counts,
                    self.pass_rate,
                    failed_numbers,
                    self.succeeded,
                )
            ],
            "nb_total bigint, nb_pass bigint, nb_fail bigint, nb_error bigint, "
            "taux_reussite double, failed_rules string, succes boolean",
        )


def run_checks(
    spark: SparkSession, checks: Mapping[int, Check], tables: Mapping[str, DataFrame]
) -> QualityReport:
    """Run numbered checks on named tables. A check that cannot run does not affect the others."""
    error_counts: dict[Check, int] = {}
    for name, df in tables.items():
        row_checks = [
            c for c in checks.values() if isinstance(c, RowCheck) and c.table == name
        ]
        for batch in batched(row_checks, _CHECKS_PER_SCAN):
            try:
                error_counts |= _count_violations(nan_to_null(df), batch)
            except _UnreadableTableError as error:
                log.warning("no check can run on %s: %s", name, error)
                break
    for check in checks.values():
        if isinstance(check, QueryCheck):
            error_counts |= _count_by_query(check, tables)
        elif isinstance(check, InvalidCheck):
            _log_check_error(check, check.problem)
    results = (
        _build_check_result(number, check, error_counts.get(check))
        for number, check in checks.items()
    )
    return QualityReport(spark, tuple(results))


class _UnreadableTableError(Exception):
    """Raised when a scan fails because of unreadable table files rather than a faulty check."""


def _count_violations(df: DataFrame, checks: Sequence[RowCheck]) -> dict[Check, int]:
    """Count violations in one scan. On error, bisect the checks to isolate the faulty ones.

    A check that is incompatible with the table's schema fails during analysis, before any scan.
    """
    try:
        return dict(
            zip(checks, df.agg(*(F.count_if(c.violation) for c in checks)).first())
        )
    except _SPARK_ERRORS as error:
        if read_failure := re.search(r"\[FAILED_READ_FILE.*", str(error)):
            raise _UnreadableTableError(read_failure[0]) from error
        if len(checks) == 1:
            _log_check_error(checks[0], error)
            return {}
    middle = len(checks) // 2
    return _count_violations(df, checks[:middle]) | _count_violations(
        df, checks[middle:]
    )


def _count_by_query(
    check: QueryCheck, tables: Mapping[str, DataFrame]
) -> dict[Check, int]:
    try:
        return {check: check.count_errors(tables)}
    except (*_SPARK_ERRORS, KeyError) as error:
        _log_check_error(check, error)
        return {}


def _log_check_error(check: Check, error: Exception | str) -> None:
    log.warning("check %r cannot run: %s", check.name, str(error).partition("\n")[0])


def _build_check_result(
    number: int, check: Check, error_count: int | None
) -> CheckResult:
    if error_count is None:
        return CheckResult(number, check.name, ERROR, -1)
    if error_count <= check.tolerance:
        return CheckResult(number, check.name, PASS, error_count)
    log.warning("check %r failed with %d errors", check.name, error_count)
    return CheckResult(number, check.name, FAIL, error_count)
