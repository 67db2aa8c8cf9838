"""Run data quality checks on staging tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import all_matching_labels
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.joins import flag_matches, lookup_join
from rehouse.operators.keys import find_duplicate_keys
from rehouse.operators.rules import Rule, group_by_table, check_rules
from rehouse.plans.run_log import Run
from rehouse.plans.writes import replace_with_rejects
from rehouse.session import map_concurrently
from rehouse.storage.store import Store, utc_now_iso

# Issue type and message template for logging duplicate keys.
DUPLICATE_ISSUE = "DUPLICATE_PK"
DUPLICATE_DETAILS = "Found %d duplicate IDs"


def scan_quality(
    tables: Mapping[str, DataFrame],
    run: Run,
    keys: Mapping[str, str],
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Log one issue per table with duplicate keys and one per failed rule, and return all the run's issues.

    A check that cannot run is logged as an error and does not stop the others. Key and rule checks read different
    columns, so they run as separate, concurrent jobs.
    """
    rule_errors = dict.fromkeys(
        (rule.table_name, rule.problem(tables)) for rule in rules if not rule.is_ignored
    )
    run.log_errors((f"Quality-{name}", error) for name, error in rule_errors if error)

    def check_duplicate_keys(name: str) -> list[tuple]:
        n_duplicates = find_duplicate_keys(tables[name], [keys[name]]).count()
        return (
            [(name, DUPLICATE_ISSUE, n_duplicates, DUPLICATE_DETAILS % n_duplicates)]
            if n_duplicates
            else []
        )

    def check_table_rules(name: str) -> list[tuple]:
        failed_df = check_rules(run.spark, tables, group_by_table(rules)[name]).where(
            "status = 'failed'"
        )
        return failed_df.select(
            "table_name", "issue_type", "n_violations", "details"
        ).collect()

    def run_check(task: tuple) -> list[tuple]:
        check, name = task
        with run.surviving(f"Quality-{name}"):
            return check(name)
        return []

    tasks = [(check_duplicate_keys, name) for name in tables if name in keys]
    tasks += [
        (check_table_rules, name) for name in tables if name in group_by_table(rules)
    ]
    run.record_rows(
        "issues",
        (
            (*issue, utc_now_iso())
            for issues in map_concurrently(run.spark, run_check, tasks)
            for issue in issues
        ),
    )
    return run.entries("issues")


def quarantine(
    df: DataFrame,
    target: Store,
    table_name: str,
    key_col: str,
    order_col: str,
    rules: Mapping[str, Rule],
    parents: Mapping[ForeignKey, DataFrame],
) -> None:
    """Split distinct staging records into the clean table ``table_name`` and its rejects table.

    Each reject lists all applicable ``reasons``: null_key, superseded (a later record has the same key), the labels
    of violated ``rules``, and orphan.
    """
    latest_df = (
        df.groupBy(key_col)
        .agg(F.expr(f"nullif(max({order_col}), min({order_col})) AS _latest"))
        .dropna()
    )
    flagged_df = lookup_join(df.distinct(), latest_df, key_col, like=df)
    is_orphan = F.lit(False)
    for fk, parent_df in parents.items():
        flag_col = f"_has_{fk.column}"
        flagged_df = flag_matches(
            flagged_df, fk.column, parent_df.select(fk.parent_key), flag_col, like=df
        )
        is_orphan |= F.col(fk.column).isNotNull() & ~F.col(flag_col)
    reasons = {
        "null_key": F.col(key_col).isNull(),
        "superseded": F.col(order_col) < F.col("_latest"),
        **{label: rule.violation(df) for label, rule in rules.items()},
        "orphan": is_orphan,
    }
    validated_df = flagged_df.select(
        *df.columns, all_matching_labels(reasons).alias("reasons")
    )
    with target.transaction() as txn:
        replace_with_rejects(
            txn, table_name, validated_df, F.col("reasons") == "", findings=["reasons"]
        )
