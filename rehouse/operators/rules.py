"""Declarative data-quality rules. All rules for a table are checked in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rehouse.functions.conditions import any_of
from rehouse.functions.sql_text import column, literal
from rehouse.functions.types import is_numeric_type
from rehouse.operators.frames import explode_rows, literal_frame, union_all

# Maps each rule type to the issue type logged for its violations.
ISSUE_TYPES = {
    "required": "MISSING_VALUE",
    "range": "OUT_OF_RANGE",
    "regex": "INVALID_FORMAT",
    "enum": "INVALID_CHOICE",
}
DEFAULT_MESSAGE = "Validation Failed"

RESULT_SCHEMA = "rule_id bigint, table_name string, status string, n_violations bigint, issue_type string, details string"


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. Table and column names are case-insensitive; values are compared exactly.

    - ``required``: not null and not an empty string. Nulls pass all other rule types.
    - ``range``: a number between ``min_value`` and ``max_value`` inclusive; either bound may be omitted.
    - ``regex``: a string containing a match for the Java regular expression ``pattern``.
    - ``enum``: a string listed in ``allowed``.
    """

    table_name: str
    column_name: str
    rule_type: str | None
    min_value: Decimal | float | None = None
    max_value: Decimal | float | None = None
    pattern: str | None = None
    allowed: Sequence[str | None] | None = None
    msg: str | None = None
    rule_id: int | None = None

    @property
    def is_ignored(self) -> bool:
        """Whether the rule is a no-op: its type is unknown, or it is a range without bounds."""
        is_unbounded = (
            self.rule_type == "range"
            and self.min_value is None
            and self.max_value is None
        )
        return self.rule_type not in ISSUE_TYPES or is_unbounded

    def problem(self, tables: Mapping[str, DataFrame]) -> str | None:
        """Return the reason the rule cannot run on these tables, or None if it can."""
        df = tables.get(self.table_name.lower())
        if df is None:
            return f"there is no table {self.table_name}"
        dtype = self._type_in(df)
        if dtype is None:
            return f"{self.table_name} has no column {self.column_name}"
        supports_dtype = {
            "range": is_numeric_type(dtype),
            "regex": dtype == "string",
            "enum": dtype == "string",
        }
        if not supports_dtype.get(self.rule_type, True):
            return f"a {self.rule_type} rule does not suit the {dtype} column {self.column_name}"
        if self.rule_type == "regex" and not _is_valid_regex(
            df.sparkSession, self.pattern
        ):
            return f"{self.pattern!r} is not a regular expression"
        if self.rule_type == "enum" and not self.allowed:
            return f"no values are allowed for {self.column_name}"
        return None

    def violation(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows that violate the rule and false otherwise."""
        value = column(self.column_name)
        if self.rule_type == "required":
            return (
                value.isNull() | (value == "")
                if self._type_in(df) == "string"
                else value.isNull()
            )
        if self.rule_type == "range":
            is_violation = (value < F.lit(self.min_value)) | (
                value > F.lit(self.max_value)
            )
        elif self.rule_type == "regex":
            is_violation = ~value.rlike(self.pattern)
        else:
            is_violation = ~value.isin(
                [str(entry) for entry in self.allowed if entry is not None]
            )
        return value.isNotNull() & is_violation.eqNullSafe(True)

    def _type_in(self, df: DataFrame) -> str | None:
        return {name.lower(): dtype for name, dtype in df.dtypes}.get(
            self.column_name.lower()
        )


def group_by_table(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    rules_by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_table.setdefault(rule.table_name.lower(), []).append(rule)
    return rules_by_table


def check_rules(
    spark: SparkSession, tables: Mapping[str, DataFrame], rules: Iterable[Rule]
) -> DataFrame:
    """Evaluate the rules and return one row per rule with its ``status``: passed, failed, ignored or error.

    An invalid rule does not stop the others. Failed rules include the ``issue_type`` and ``details`` to log.
    """
    runnable_rules, skipped_results = [], []
    for rule in rules:
        if rule.is_ignored or rule.problem(tables):
            status = "ignored" if rule.is_ignored else "error"
            skipped_results.append(
                (rule.rule_id, rule.table_name.lower(), status, None, None, None)
            )
        else:
            runnable_rules.append(rule)
    result_dfs = [
        _check_table(name, tables[name], table_rules)
        for name, table_rules in group_by_table(runnable_rules).items()
    ]
    return union_all(
        [*result_dfs, literal_frame(spark, skipped_results, RESULT_SCHEMA)]
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``keep_cols``, ``column_name`` and ``bad_value`` as text."""
    conditions = [rule.violation(df) for rule in rules]
    rule_results = explode_rows(
        {
            "column_name": rule.column_name,
            "bad_value": column(rule.column_name).cast("string"),
            "_breaks": is_violation,
        }
        for rule, is_violation in zip(rules, conditions)
    )
    return (
        df.where(any_of(conditions))
        .select(*keep_cols, rule_results)
        .where("_breaks")
        .drop("_breaks")
    )


def monthly_violation_rates(
    df: DataFrame, rules: Sequence[Rule], source_col: str, time_col: str
) -> DataFrame:
    """Return the fraction of rows that violate any rule, per source and month.

    ``previous_share`` is the rate in the source's previous month with data.
    """
    return (
        df.groupBy(
            source_col,
            F.trunc(F.col(time_col).cast("date"), "month").alias("load_month"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(any_of(rule.violation(df) for rule in rules)).alias("n_bad"),
        )
        .withColumn("bad_share", F.col("n_bad") / F.col("n_rows"))
        .withColumn(
            "previous_share",
            F.lag("bad_share").over(
                Window.partitionBy(source_col).orderBy("load_month")
            ),
        )
    )


def violation_rates(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with the table's ``n_rows``, ``n_violations`` and violation ``rate``, in one scan."""
    violation_counts = F.array(*(F.count_if(rule.violation(df)) for rule in rules))
    rule_results = explode_rows(
        {
            "rule_id": F.lit(rule.rule_id).cast("bigint"),
            "column_name": rule.column_name,
            "issue_type": ISSUE_TYPES[rule.rule_type],
            "message": DEFAULT_MESSAGE if rule.msg is None else rule.msg,
            "n_violations": F.col("counts")[index],
        }
        for index, rule in enumerate(rules)
    )
    totals_df = df.agg(F.count("*").alias("n_rows"), violation_counts.alias("counts"))
    return totals_df.select("n_rows", rule_results).withColumn(
        "rate", F.try_divide("n_violations", "n_rows")
    )


def _check_table(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return violation_rates(df, rules).selectExpr(
        "rule_id",
        f"{literal(table_name)} AS table_name",
        "IF(n_violations > 0, 'failed', 'passed') AS status",
        "n_violations",
        "IF(n_violations > 0, issue_type, NULL) AS issue_type",
        "IF(n_violations > 0, concat(message, ' (', n_violations, ' rows)'), NULL) AS details",
    )


def _is_valid_regex(spark: SparkSession, pattern: str | None) -> bool:
    if pattern is None:
        return False
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
    except IllegalArgumentException:
        return False
    return True
