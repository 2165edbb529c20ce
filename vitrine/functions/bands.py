"""Rule-based labelling and binning, generated as SQL so that views can reuse it."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import sql_text


def first_match_sql(rules: Iterable[tuple[str, str]], default: str) -> str:
    """Build a CASE expression from ordered `(label, condition)` rules and a `default` label."""
    branches = " ".join(
        f"WHEN {condition} THEN {sql_text(label)}" for label, condition in rules
    )
    return f"CASE {branches} ELSE {sql_text(default)} END"


@dataclass(frozen=True)
class Bands:
    """Contiguous numeric bins with inclusive lower bounds.

    Nulls get the `missing` label, or the last label if `missing` is not set.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    missing: str | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            self.edges
        ):
            raise ValueError("bands need ascending edges and one label more than edges")

    def sql(self, expr: str) -> str:
        """Build SQL that maps the SQL expression `expr` to its band label."""
        rules = [
            (label, f"{expr} < {edge}") for label, edge in zip(self.labels, self.edges)
        ]
        if self.missing is not None:
            rules.append((self.missing, f"{expr} IS NULL"))
        return first_match_sql(rules, self.labels[-1])

    def of(self, expr: str) -> Column:
        """Return the band label of the SQL expression `expr` as a column."""
        return F.expr(self.sql(expr))
