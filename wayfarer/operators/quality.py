"""Data-quality rules checked before results are published.

Every rule yields ``(rule, column_name, row_count, unexpected_count, success)``.
Range rules ignore nulls and count NaN as unexpected. All rules of a table are
computed in one aggregation; only the handful of rule rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import FloatType, DoubleType

RULE_SCHEMA = "rule string, column_name string, row_count bigint, unexpected_count bigint, success boolean"


@dataclass(frozen=True)
class Rule:
    """One expectation: ``not_null``, ``unique`` or ``between`` on a column."""

    kind: str
    column: str
    minimum: float | None = None
    maximum: float | None = None


class ValidationFailed(RuntimeError):
    """At least one rule failed; nothing may be published."""

    def __init__(self, failures):
        self.failures = failures
        summary = ", ".join(f"{r['rule']}({r['column_name']}): {r['unexpected_count']} unexpected"
                            for r in failures)
        super().__init__(f"feature validation failed: {summary}")


# The six rules a published user-keyed feature table must meet.
USER_FEATURE_RULES = (
    Rule("not_null", "user_id"),
    Rule("unique", "user_id"),
    Rule("between", "total_sessions", 0, None),
    Rule("between", "total_bookings", 0, None),
    Rule("between", "total_nights", 0, None),
    Rule("between", "avg_discount_rate", 0, 1),
)

# Range rules for the trip-keyed feature table.
TRIP_FEATURE_RULES = (
    Rule("between", "total_sessions", 0, None),
    Rule("between", "cancellation_rate", 0, 1),
    Rule("between", "discount_usage_rate", 0, 1),
    Rule("between", "total_nights", 0, None),
    Rule("between", "total_checked_bags", 0, None),
    Rule("between", "total_base_fare", 0, None),
)


def out_of_range(col: F.Column, minimum, maximum, floating: bool) -> F.Column:
    """True for a non-null value outside the inclusive bounds, or NaN."""
    bad = F.lit(False)
    if minimum is not None:
        bad = bad | (col < F.lit(minimum))
    if maximum is not None:
        bad = bad | (col > F.lit(maximum))
    if floating:
        bad = F.isnan(col) | bad
    return col.isNotNull() & bad


def _floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def check_rules(df: DataFrame, rules) -> DataFrame:
    """Evaluate ``rules`` on ``df`` as rule rows, in the order given.

    Uniqueness needs a grouping by its column; the other rules are folded into
    that same aggregation, so the table is read once.
    """
    unique_cols = sorted({r.column for r in rules if r.kind == "unique"})
    if len(unique_cols) > 1:
        raise ValueError("one uniqueness column per check")
    per_row = {}
    for i, rule in enumerate(rules):
        c = F.col(rule.column)
        if rule.kind == "not_null":
            per_row[f"r{i}"] = c.isNull().cast("bigint")
        elif rule.kind == "between":
            per_row[f"r{i}"] = out_of_range(c, rule.minimum, rule.maximum,
                                            _floating(df, rule.column)).cast("bigint")
        elif rule.kind != "unique":
            raise ValueError(f"unknown rule {rule.kind!r}")
    flagged = df.select(*([F.col(unique_cols[0]).alias("_key")] if unique_cols else []),
                        *[v.alias(k) for k, v in per_row.items()])
    if unique_cols:
        grouped = (flagged.groupBy("_key")
                   .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(k).alias(k) for k in per_row]))
        repeated = F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)
        totals = grouped.agg(F.sum("_n").alias("_rows"), F.sum(repeated).alias("_dup"),
                             *[F.sum(k).alias(k) for k in per_row])
    else:
        totals = flagged.agg(F.count(F.lit(1)).alias("_rows"), F.lit(0).alias("_dup"),
                             *[F.sum(k).alias(k) for k in per_row])
    rows = []
    for i, rule in enumerate(rules):
        unexpected = F.col("_dup") if rule.kind == "unique" else F.col(f"r{i}")
        unexpected = F.coalesce(unexpected, F.lit(0)).cast("bigint")
        rows.append(F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.column).alias("column_name"),
                             F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
                             unexpected.alias("unexpected_count"),
                             (unexpected == 0).alias("success")))
    return totals.select(F.inline(F.array(*rows)))


def expect_not_null(df: DataFrame, column: str) -> DataFrame:
    return check_rules(df, [Rule("not_null", column)])


def expect_unique(df: DataFrame, column: str) -> DataFrame:
    """Every row of a repeated non-null value is unexpected; nulls are ignored."""
    return check_rules(df, [Rule("unique", column)])


def validate(df: DataFrame, rules=USER_FEATURE_RULES) -> list[dict]:
    """Check ``rules`` and raise ``ValidationFailed`` if any fails; returns the rule rows."""
    results = [r.asDict() for r in check_rules(df, rules).collect()]
    failures = [r for r in results if not r["success"]]
    if failures:
        raise ValidationFailed(failures)
    return results


def feature_contract_split(features: DataFrame) -> DataFrame:
    """Mark each feature row valid or not and list the failing columns, sorted.

    A row is valid when the id is present, the three counts are present and
    non-negative and the rate, with NaN read as 0, is present and in [0, 1].
    """
    rate = F.when(F.isnan("avg_discount_rate"), F.lit(0.0)).otherwise(F.col("avg_discount_rate"))
    checks = {
        "avg_discount_rate": rate.isNull() | (rate < 0) | (rate > 1),
        "total_bookings": F.col("total_bookings").isNull() | (F.col("total_bookings") < 0),
        "total_nights": F.col("total_nights").isNull() | (F.col("total_nights") < 0),
        "total_sessions": F.col("total_sessions").isNull() | (F.col("total_sessions") < 0),
        "user_id": F.col("user_id").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in sorted(checks.items())]))
    return (features
            .select("user_id", "total_sessions", "total_nights", rate.alias("avg_discount_rate"),
                    "total_bookings", reasons.alias("reasons"))
            .select("user_id", "total_sessions", "total_nights", "avg_discount_rate", "total_bookings",
                    (F.size("reasons") == 0).alias("valid"), "reasons"))
