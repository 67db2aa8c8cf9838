"""Test applying and rolling back versioned schema migrations."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from rehouse.cli import main
from rehouse.operators.frames import literal_frame
from rehouse.plans.schema_migrations import (
    SchemaMigration,
    ledger,
    migrate_schema,
    roll_back,
)
from rehouse.queries.schema_changes import apply_schema_migrations
from rehouse.storage.store import Store
from tests import awkward_tables
from tests.helpers import assert_rows_equal, write_tree


@pytest.fixture
def users(spark, store):
    store.save("users", literal_frame(spark, [(1, -1), (2, None)], "id int, age int"))
    return store


def apply(store, *statements):
    migrations = [
        SchemaMigration(f"{version}.sql", statement)
        for version, statement in enumerate(statements)
    ]
    return [step.status for step in migrate_schema(store, reversed(migrations))]


def test_rerun_skips_applied_migrations_and_retries_failed_one(spark, users):
    statements = [
        """-- ALTER TABLE users DROP COLUMN IF EXISTS id;
        alter table Users
        add column if not exists Note varchar(9) default 'it''s --;';""",
        "ALTER TABLE users ADD CHECK (age >= 0);",
        "ALTER TABLE users ADD COLUMN IF NOT EXISTS credit DECIMAL(10,\n 2) DEFAULT -12.50;",
    ]
    assert apply(users, *statements) == ["applied", "failed", "pending"]
    users.save("users", users.read("users").where("id = 2"))
    reopened = Store(spark, users.root)
    assert apply(reopened, *statements) == ["skipped", "applied", "applied"]
    assert_rows_equal(
        reopened.read("users"), [(2, None, "it's --;", Decimal("-12.50"))]
    )
    assert [
        entry.version for entry in ledger(reopened).orderBy("applied_at").collect()
    ] == ["0", "1", "2"]


def test_retries_failed_file_that_shares_version_with_applied_file(users):
    scripts = {
        "1.a.sql": "ALTER TABLE users ADD CHECK (id >= 0);",
        "1.b.sql": "ALTER TABLE users ADD CHECK (age >= 0);",
    }
    migrations = [
        SchemaMigration(*file)
        for file in {**scripts, "2.sql": scripts["1.a.sql"]}.items()
    ]
    for first_status in ("applied", "skipped"):
        assert [step.status for step in migrate_schema(users, migrations)] == [
            first_status,
            "failed",
            "pending",
        ]


def test_omitted_columns_use_defaults_evaluated_at_load_time(spark, store):
    create_sql = """CREATE TABLE IF NOT EXISTS t (id SERIAL PRIMARY KEY, k INT, n INT NOT NULL DEFAULT 7,
        note TEXT CHECK (note != ' DEFAULT (') DEFAULT 'a, b', made TIMESTAMP DEFAULT CURRENT_TIMESTAMP);"""
    alter_sql = """ALTER TABLE t ADD COLUMN IF NOT EXISTS seen TIMESTAMP DEFAULT CURRENT_TIMESTAMP;
        ALTER TABLE t ADD COLUMN IF NOT EXISTS since DATE DEFAULT DATE '2024-01-01';"""
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    migrate_schema(store, [SchemaMigration("1.sql", create_sql)])
    with store.transaction(str(january)) as txn:
        txn.append("t", literal_frame(spark, [(1,), (1,)], "k int"))
    migrate_schema(store, [SchemaMigration("2.sql", alter_sql)], str(february))
    with Store(spark, store.root).transaction(str(march)) as txn:
        txn.append("t", literal_frame(spark, [(2, None)], "k int, n int"))
    first_load_values = (1, 7, "a, b", january, february)
    since = date(2024, 1, 1)
    expected = [
        (1, *first_load_values, since),
        (2, *first_load_values, since),
        (3, 2, None, "a, b", march, march, since),
    ]
    assert_rows_equal(Store(spark, store.root).read("t"), expected)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE IF EXISTS users;",
        "-- nothing but a comment",
        "ALTER TABLE nowhere DROP COLUMN IF EXISTS age;",
        "CREATE INDEX IF NOT EXISTS i ON nowhere(age);",
        "ALTER TABLE users ADD CHECK (height >= 0);",
        "ALTER TABLE users ADD COLUMN IF NOT EXISTS n INT DEFAULT 'many';",
        "ALTER TABLE users ADD COLUMN IF NOT EXISTS n VARCHAR(2) DEFAULT 'long';",
        "ALTER TABLE users ADD COLUMN IF NOT EXISTS n INT DEFAULT 1 UNIQUE;",
        "CREATE TABLE IF NOT EXISTS t (shape POLYGON);",
        "CREATE TABLE IF NOT EXISTS t (id INT); ALTER TABLE users ADD CHECK (age >= 0);",
    ],
)
def test_failed_statement_leaves_store_unchanged(users, statement):
    version = users.version
    assert apply(users, statement) == ["failed"] and users.version == version


def test_created_table_has_declared_schema(store):
    columns = """id SERIAL PRIMARY KEY, sum DECIMAL(10, 2) CHECK (sum IN (1, 2)),
        s TEXT DEFAULT 'a, (b', UNIQUE (id, sum)"""
    assert apply(store, f"CREATE TABLE IF NOT EXISTS t ({columns});") == ["applied"]
    assert store.read("t").dtypes == [
        ("id", "bigint"),
        ("sum", "decimal(10,2)"),
        ("s", "string"),
    ]


def test_rollback_preserves_preexisting_tables_and_columns(users):
    apply(
        users,
        "CREATE TABLE IF NOT EXISTS users (id INT);",
        "CREATE TABLE IF NOT EXISTS teams (id INT);",
        "ALTER TABLE users ADD COLUMN IF NOT EXISTS age INT;",
        "ALTER TABLE users ADD COLUMN IF NOT EXISTS team INT;",
    )
    assert [roll_back(users) for _ in range(5)] == ["3", "2", "1", "0", None]
    assert list(users.tables) == ["users"]
    assert_rows_equal(users.read("users"), [(1, -1), (2, None)])


def test_multi_statement_migration_is_applied_and_rolled_back_as_a_unit(users):
    statements = """
        ALTER TABLE users ADD COLUMN IF NOT EXISTS badge VARCHAR(9) UNIQUE;  -- one; per user
        CREATE INDEX IF NOT EXISTS by_badge ON users(badge);
        ALTER TABLE users ADD COLUMN IF NOT EXISTS seen TIMESTAMP DEFAULT CURRENT_TIMESTAMP;
    """
    assert apply(users, statements) == ["applied"]
    assert users.read("users").where("badge IS NULL AND seen IS NOT NULL").count() == 2
    assert roll_back(users) == "0" and users.read("users").columns == ["id", "age"]


def test_drop_column_cannot_be_rolled_back(users, caplog):
    apply(users, "ALTER TABLE users DROP COLUMN IF EXISTS age;")
    assert roll_back(users) is None and "cannot be undone" in caplog.text
    assert ledger(users).count() == 1


def test_cli_migrate_status_and_rollback(users, tmp_path, capsys):
    files = {
        "1_a.sql": "CREATE TABLE IF NOT EXISTS a (id INT);",
        "2_b.sql": "NONSENSE;",
        "notes.txt": "",
    }
    migrations_dir = write_tree(tmp_path / "migrations", files)
    assert main(["schema-migrate", users.root, migrations_dir]) == 1
    assert (
        main(["schema-status", users.root, migrations_dir])
        == main(["schema-rollback", users.root])
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        *("1_a\tapplied", "2_b\tfailed"),
        *("1_a\tapplied", "2_b\tpending"),
        "Rolled back 1_a",
    ]


def test_job_reports_users_table_state_after_each_migration(spark, tmp_path):
    files = [
        ("1.a.sql", "ALTER TABLE users DROP COLUMN IF EXISTS username;"),
        (
            "2.sql",
            "ALTER TABLE users ADD COLUMN IF NOT EXISTS username VARCHAR(5) DEFAULT '';",
        ),
        ("2.sql.off", "ALTER TABLE users DROP COLUMN IF EXISTS age;"),
        ("3.sql", "ALTER TABLE users ADD CHECK (age >= 0);"),
        ("4.sql", "CREATE INDEX IF NOT EXISTS i ON users(age);"),
    ]
    user_rows = [(1, 1, "a", None, -1, None), (2, None, None, None, None, None)]
    data_dir = awkward_tables.write(
        tmp_path, {"migration_files": files, "app_users": user_rows}
    )
    unchanged_columns = "row_no,user_id,email,age,created_at"
    assert_rows_equal(
        apply_schema_migrations(spark, data_dir),
        [
            ("1.a.sql", "1", "applied", unchanged_columns, 4),
            ("2.sql", "2", "applied", f"{unchanged_columns},username", 6),
            ("3.sql", "3", "failed", f"{unchanged_columns},username", 6),
            ("4.sql", "4", "pending", None, None),
        ],
    )
