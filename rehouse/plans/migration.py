"""End-to-end migration from a folder of DBF files to validated, normalized tables and a run report."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rehouse import standard
from rehouse.operators.entities import Entity
from rehouse.operators.frames import empty_frame, literal_frame
from rehouse.operators.rules import ISSUE_TYPES, Rule
from rehouse.plans.loading import load_tables
from rehouse.plans.normalization import normalization_summary, normalize
from rehouse.plans.quality import scan_quality
from rehouse.plans.reporting import publish_run
from rehouse.plans.run_log import Run, format_exception
from rehouse.sources.dbf import DbfFiles
from rehouse.storage.scratch import scratch_scope
from rehouse.storage.store import Store, utc_now_iso

# Error context used in the run report for a fatal error.
FATAL_CONTEXT = "MAIN_CRASH"


class Migration:
    """A migration run against a warehouse folder containing ``staging``, ``normalized``, ``log`` and ``reports``.

    Steps exchange data through persisted tables, so each can run independently. With ``resume``, they append to
    the latest run and its report instead of starting a new run.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        keys: Mapping[str, str] = standard.KEYS,
        rules: Sequence[Rule] = standard.RULES,
        design: Sequence[Entity] = standard.DESIGN,
        resume: bool = False,
    ):
        self.spark = spark
        self.keys = keys
        self.rules = rules
        self.design = design
        self.staging = Store(spark, f"{warehouse}/staging")
        self.normalized = Store(spark, f"{warehouse}/normalized")
        self.reports = f"{warehouse}/reports"
        self.run = Run(Store(spark, f"{warehouse}/log"), resume)
        self.report_path: str | None = None
        self.audit_text: str | None = None

    def load(
        self,
        source: str,
        *,
        code_pages: bool = False,
        strict: bool = False,
        error_per_file: bool = False,
    ) -> DataFrame:
        """Score and load all DBF files under ``source`` and return per-table metrics.

        :param code_pages: decode text using each file's code page instead of keeping only ASCII characters.
        :param strict: load malformed values as null and keep their raw text, instead of extracting their digits.
        :param error_per_file: list every corrupt file in the report as well as in the run log.
        """
        custom_columns = {
            entity.source: entity.columns
            for entity in self.design
            if entity not in standard.DESIGN
        }
        options = {
            "code_pages": code_pages,
            "strict": strict,
            "error_per_file": error_per_file,
        }
        with scratch_scope(self.spark):
            files = DbfFiles.from_folder(self.spark, source)
            return load_tables(
                files,
                self.staging,
                self.run,
                self.keys,
                standard.DATA_COLUMNS | custom_columns,
                **options,
            )

    def check(self) -> DataFrame:
        """Check the staging tables for duplicate keys and rule violations, and return the run's issues."""
        return scan_quality(self._staged(), self.run, self.keys, self.rules)

    def normalize(self) -> DataFrame:
        """Overwrite the normalized tables and return per-table metrics."""
        normalize(self._staged(), self.normalized, self.design)
        table_names = {
            table.name
            for entity in self.design
            for table in (*entity.dimensions, entity)
        }
        self.run.record_rows(
            "normalized",
            (
                (name, self.normalized.count(name), utc_now_iso())
                for name in table_names
            ),
        )
        return normalization_summary(self.normalized, self.design)

    @contextmanager
    def reported(self) -> Iterator[Migration]:
        """Write the run report and audit text when the block exits, even after a fatal error."""
        try:
            yield self
        except Exception as exc:
            self.run.log_errors([(FATAL_CONTEXT, format_exception(exc))])
            raise
        finally:
            self.report_path, self.audit_text = publish_run(self.run, self.reports)

    def totals(self) -> DataFrame:
        """Return a count ``n`` per table and ``stage``: broken (files), read, staged, violations, normalized (rows)."""
        counts = []
        for load in self.run.entries("loads").collect():
            if load.n_broken:
                counts.append(("broken", load.table_name, load.n_broken))
            if load.n_broken < load.n_files:
                counts += [
                    ("read", load.table_name, load.n_processed),
                    ("staged", load.table_name, load.n_after),
                ]
        violations = [
            issue
            for issue in self.run.entries("issues").collect()
            if issue.issue_type in ISSUE_TYPES.values()
        ]
        for name in sorted({*self.keys, *(issue.table_name for issue in violations)}):
            counts.append(
                (
                    "violations",
                    name,
                    sum(issue.n for issue in violations if issue.table_name == name),
                )
            )
        for table in (
            table for entity in self.design for table in (*entity.dimensions, entity)
        ):
            counts.append(("normalized", table.name, self.normalized.count(table.name)))
        return literal_frame(
            self.spark, counts, "stage string, table_name string, n bigint"
        )

    def _staged(self) -> dict[str, DataFrame]:
        """Return the staging tables, with an empty DataFrame for each required table that was never loaded."""
        staged = {
            name: self.staging.read(name)
            for name in self.staging.tables
            if "/" not in name
        }
        missing = (entity for entity in self.design if entity.source not in staged)
        return staged | {
            entity.source: empty_frame(self.spark, entity.columns) for entity in missing
        }


def migrate(
    spark: SparkSession,
    source: str,
    warehouse: str,
    keys: Mapping[str, str] = standard.KEYS,
    rules: Sequence[Rule] = standard.RULES,
    design: Sequence[Entity] = standard.DESIGN,
    *,
    code_pages: bool = False,
    strict: bool = False,
    error_per_file: bool = False,
) -> Migration:
    """Load, validate and normalize the DBF files under ``source`` and write a report. See :meth:`Migration.load`."""
    with Migration(spark, warehouse, keys, rules, design).reported() as migration:
        migration.load(
            source, code_pages=code_pages, strict=strict, error_per_file=error_per_file
        )
        migration.check()
        migration.normalize()
    return migration
