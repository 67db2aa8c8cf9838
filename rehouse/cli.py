"""Migrate legacy DBF tables to a validated, normalized warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rehouse import standard
from rehouse.operators.inspection import preview
from rehouse.operators.reports import build_site_dashboards
from rehouse.operators.rules import Rule
from rehouse.plans import schema_migrations
from rehouse.plans.intake import convert_dumps
from rehouse.plans.migration import Migration, migrate
from rehouse.plans.reporting import write_audit_texts
from rehouse.plans.schema_export import export_schema, build_staging_ddl
from rehouse.plans.sql_export import export_script
from rehouse.queries import get_jobs
from rehouse.session import build_session
from rehouse.sources.database import SETTING_PREFIX, Database
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.hex_dumps import read_dump_folder
from rehouse.sources.run_reports import parse_reports, read_report_folder
from rehouse.sources.settings import rules_from_mapping
from rehouse.storage.store import Store

EXIT_FAILURE = 1

READ_OPTIONS = {
    "code_pages": "keep accented letters, by reading text in each file's code page",
    "strict": "set malformed values aside instead of salvaging their digits",
    "error_per_file": "name every broken file in the run report",
}

Command = Callable[[SparkSession, Namespace], DataFrame | int | None]


def main(argv: Sequence[str] | None = None) -> int:
    given = _build_parser().parse_args(argv)
    result = given.command(build_session(given.master, dict(given.conf)), given)
    if not isinstance(result, DataFrame):
        return result or 0
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.rows, truncate=False)
    return 0


def _migrate(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load, validate and normalize a folder of DBF files, then print the audit report."""
    migration = migrate(
        spark,
        given.source,
        given.warehouse,
        _get_table_keys(given),
        _load_rules(given),
        **_get_read_options(given),
    )
    print(migration.audit_text)
    return migration.totals()


def _load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Start a run by loading a folder of DBF files into staging."""
    with Migration(
        spark, given.warehouse, _get_table_keys(given)
    ).reported() as migration:
        return migration.load(given.source, **_get_read_options(given))


def _check(spark: SparkSession, given: Namespace) -> DataFrame:
    """Resume the latest run: check staging for duplicate keys and rule violations."""
    with Migration(
        spark, given.warehouse, _get_table_keys(given), _load_rules(given), resume=True
    ).reported() as migration:
        return migration.check()


def _normalize(spark: SparkSession, given: Namespace) -> DataFrame:
    """Resume the latest run: rebuild the normalized tables from staging."""
    with Migration(spark, given.warehouse, resume=True).reported() as migration:
        return migration.normalize()


def _inspect(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show the row count and the first rows of each DBF file in a folder."""
    files = DbfFiles.from_folder(spark, given.source).report_broken()
    preview_df = preview(files).join(
        files.catalog().select("file_id", "path"), "file_id"
    )
    return preview_df.orderBy("path", "preview_no").select(
        "path", "total_rows", "rec_no", "row_text"
    )


def _export_sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Export a folder of DBF files as a SQL script."""
    inserts_df = export_script(
        DbfFiles.from_folder(spark, given.source).report_broken(),
        given.target,
        given.database,
    )
    return inserts_df.groupBy("table_name").sum("n_rows").toDF("table_name", "n_rows")


def _export_normalized(spark: SparkSession, given: Namespace) -> DataFrame:
    """Export a warehouse's normalized tables as a SQL script, including keys and constraints."""
    store = Store(spark, f"{given.warehouse}/normalized")
    staging_ddl = build_staging_ddl(
        standard.DATA_COLUMNS, standard.KEYS, given.database
    )
    batches_df = export_schema(
        store, standard.DESIGN, given.target, f"{given.database}_norm", staging_ddl
    )
    return batches_df.groupBy("table_name").sum("n_rows").toDF("table_name", "n_rows")


def _convert_hex(spark: SparkSession, given: Namespace) -> DataFrame:
    """Convert a folder of hex dumps into DBF files."""
    return convert_dumps(read_dump_folder(spark, given.source), given.target)


def _audit(spark: SparkSession, given: Namespace) -> None:
    """Write a text audit report for each JSON run report in a folder."""
    write_audit_texts(read_report_folder(spark, given.reports), given.target)


def _dashboard(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show the metrics from each site's latest JSON run report in a folder."""
    return build_site_dashboards(
        parse_reports(read_report_folder(spark, given.reports))
    )


def _tables(spark: SparkSession, given: Namespace) -> None:
    """List the tables in a store, such as <warehouse>/normalized, with their row counts."""
    for name, table in sorted(Store(spark, given.store).tables.items()):
        print(f"{name}\t{table.n_rows}")


def _read(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show a stored table, or copy it to a plain Parquet folder with --output."""
    return Store(spark, given.store).read(given.table)


def _publish(spark: SparkSession, given: Namespace) -> None:
    """Upsert a stored table, by its key, into the database that the setting spark.rehouse.jdbc.url names."""
    if spark.conf.get(SETTING_PREFIX + "url", None) is None:
        raise SystemExit(f"Set {SETTING_PREFIX}url")
    Database.from_settings(spark).upsert(
        Store(spark, given.store).read(given.table), given.table, given.key
    )


def _schema_migrate(spark: SparkSession, given: Namespace) -> int:
    """Apply pending .sql migrations from a folder to a store."""
    migrations = schema_migrations.read_migrations_from_folder(spark, given.migrations)
    steps = schema_migrations.migrate_schema(Store(spark, given.store), migrations)
    for step in steps:
        print(f"{step.migration.version}\t{step.status}")
    return EXIT_FAILURE if any(step.status == "failed" for step in steps) else 0


def _schema_rollback(spark: SparkSession, given: Namespace) -> int:
    """Roll back a store's latest migration."""
    store = Store(spark, given.store)
    rolled_back = schema_migrations.roll_back(store)
    print(f"Rolled back {rolled_back}" if rolled_back else "Nothing was rolled back")
    return (
        EXIT_FAILURE
        if rolled_back is None and schema_migrations.get_latest_version(store)
        else 0
    )


def _schema_status(spark: SparkSession, given: Namespace) -> None:
    """List a store's applied migrations and the pending migrations in a folder."""
    applied = {
        entry.version
        for entry in schema_migrations.ledger(Store(spark, given.store)).collect()
    }
    available = {
        migration.version
        for migration in schema_migrations.read_migrations_from_folder(
            spark, given.migrations
        )
    }
    for version in sorted(applied | available):
        print(f"{version}\t{'applied' if version in applied else 'pending'}")


def _run_job(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a built-in job on a folder of input tables."""
    return get_jobs()[given.job](spark, given.data_dir)


def _get_table_keys(given: Namespace) -> dict[str, str]:
    return standard.KEYS | {table.lower(): key.lower() for table, key in given.key}


def _get_read_options(given: Namespace) -> dict[str, bool]:
    return {name: getattr(given, name) for name in READ_OPTIONS}


def _load_rules(given: Namespace) -> Sequence[Rule]:
    if given.rules is None:
        return standard.RULES
    text = given.rules.read_text("utf-8")
    if given.rules.suffix == ".json":
        return rules_from_mapping(json.loads(text))
    try:
        import yaml
    except ImportError:
        raise SystemExit(
            "Reading YAML needs PyYAML; the same rules can be given as a .json file"
        ) from None
    return rules_from_mapping(yaml.safe_load(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not key or not value:
        raise argparse.ArgumentTypeError("expected two parts joined by =")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    key_value_options = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf", metavar="NAME=VALUE", help="a Spark setting", **key_value_options
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder instead"
        )
        return subparser

    migrate_parser = add_command("migrate", _migrate, "source", "warehouse")
    load_parser = add_command("load", _load, "source", "warehouse")
    check_parser = add_command("check", _check, "warehouse")
    for subparser in (migrate_parser, load_parser, check_parser):
        subparser.add_argument(
            "--key",
            metavar="TABLE=COLUMN",
            help="another table's key",
            **key_value_options,
        )
    for subparser in (migrate_parser, load_parser):
        for name, help_text in READ_OPTIONS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=help_text
            )
    for subparser in (migrate_parser, check_parser):
        subparser.add_argument(
            "--rules",
            type=Path,
            help="a YAML or JSON file of rules to use instead of the standard ones",
        )
    add_command("normalize", _normalize, "warehouse")
    add_command("inspect", _inspect, "source")
    add_command("export-sql", _export_sql, "source", "target").add_argument(
        "--database", default="staging"
    )
    add_command(
        "export-normalized", _export_normalized, "warehouse", "target"
    ).add_argument("--database", default="staging")
    add_command("convert-hex", _convert_hex, "source", "target")
    add_command("audit", _audit, "reports", "target")
    add_command("dashboard", _dashboard, "reports")
    add_command("tables", _tables, "store")
    add_command("read", _read, "store", "table")
    add_command("publish", _publish, "store", "table", "key")
    add_command("schema-migrate", _schema_migrate, "store", "migrations")
    add_command("schema-rollback", _schema_rollback, "store")
    add_command("schema-status", _schema_status, "store", "migrations")

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=get_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    run_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in get_jobs().items()
    )
    return parser
