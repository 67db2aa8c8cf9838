"""A small synthetic dataset covering every input table, in which nearly every row is an edge case.

Names, phone numbers, accounts and the corrupt files and reports are all synthetic test data. Tables are skewed so
that one key or site holds about a third of the rows, IDs include boundary values, and nullable columns are often null.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rehouse.functions.sql_text import to_ddl
from rehouse.sources import tables
from rehouse.sources.settings import RULE_COLUMNS
from tests.helpers import NEW_YEAR, DeletedRecord, dbf

SCHEMAS = tables.SCHEMAS | {
    "quality_rules": to_ddl(RULE_COLUMNS),
    "nation": "n_nationkey int",
    "part": "p_partkey bigint",
    "customer": "c_custkey bigint, c_nationkey int",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double",
}

EXTREME_IDS = [0, -7, 2**31, 2**63 - 1, -(2**63)]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ANN ",
    "ann",
    "O'Neil",
    'a"b\\c',
    "Zoë\t",
    "ZOË",
    "名前",
    "😀" * 50,
    "x" * 51,
]
CITIES = [
    None,
    "",
    " ",
    "PUNE",
    "PUNE",
    "PUNE",
    "Pune",
    " PUNE",
    "PUNA",
    "PNE",
    "PUNEE",
    "UPNE",
    "É",
    "é",
    "y" * 51,
]
PHONES = [
    None,
    "",
    "0000000000",
    "0123456789",
    "0123456780",
    "0123456789\n",
    "012345678",
    "٠١٢٣٤٥٦٧٨٩",
    "1" * 21,
]
DEPARTMENTS = [
    None,
    "",
    "IT",
    "it",
    "IT ",
    "HR",
    "SALES",
    "Sales",
    "ADMIN",
    "Büro",
    "BÜRO",
    "d" * 51,
]
DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1899, 12, 30),
    date(2024, 2, 29),
    date(9999, 12, 31),
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "0.5",
            "-0.01",
            "1",
            "12.34",
            "99999999.99",
            "100000000",
            "-999999999999.99",
        ],
    ),
]
FLAGS = [None, True, False]
ROLLBACK_TEXTS = [None, "-- WARNING", "-- warning", "DROP"]

# Quarter boundaries, plus a timestamp in New York's daylight saving time gap.
EDGE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
]

NUMBER_TEXTS = [
    "",
    "7",
    "-0",
    "0.5",
    "-.005",
    "99.995",
    "1.2.3",
    "****",
    "1E5",
    "+5",
    "-",
    "007.10",
    "123456789",
]
DATE_TEXTS = [
    "",
    "20240229",
    "20230229",
    "00000101",
    "00010101",
    "2024011",
    "2024-1-1",
    "20251399",
]
FLAG_TEXTS = ["", "T", "f", "y", "N", "1", "0", "?", "x"]
FIELD_TEXTS = [
    b"",
    b"ANN",
    b"  O'NEIL",
    b"REN\x90",
    b"\x81\x9d\xff",
    b"A\tB\x00C\x7f",
    b"IT",
    b"0123456789",
    b"w" * 60,
]

DBF_LAYOUTS = {
    "customers": [
        "CUST_ID:N:19 NAME:C:60 CITY:C:60 PHONE:C:24",
        "PHONE:c:10 :C:3 NAME:C:4 CUST_ID:n:6 NAME:C:20 RATING:C:1",
        "NAME:C:8",
    ],
    "employees": [
        "EMP_ID:N:6 EMP_NAME:C:60 DEPT:C:56 DOJ:D:8 ACTIVE:L:1",
        "EMP_ID:N:19 DEPT:C:2",
    ],
    "products": ["PROD_ID:N:20 PROD_NAME:C:60 PRICE:N:12:2 STOCK:N:11 LEAFLET:M:10"],
    "orders": [
        "ORDER_ID:N:12 CUST_ID:N:12 ORDER_DT:D:8 AMOUNT:N:12:2",
        "AMOUNT:N:10 ORDER_DT:d:8 CUST_ID:N:4 ORDER_ID:N:4 PAID:L:1",
        "ORD_NO:N:4 AMOUNT:N:8:1",
    ],
    "shipments": [
        "SHIP_NO:N:8 CUST_NAME:C:20 SHIP_DT:D:8 FREIGHT:N:9:2 INSURED:L:1 TRACK_NO:C:10",
        "SHIP_NO:N:3",
    ],
    "daybook": [
        "ENTRY_DT:D:8 ACCOUNT:N:6 DEBIT:N:14:3 RATE:F:10:4",
        "ENTRY_DT:C:8 ACCOUNT:C:8 DEBIT:N:12:2 TILL:I:4",
    ],
    "_odd näme+%20:1": [
        "FILE_ID:N:4 A.B:C:3 REC_NO:L:1",
        " ".join(f"F{i}:L:1" for i in range(17)),
    ],
}


def build_tables(seed: int = 0) -> dict[str, list[tuple]]:
    return _TableBuilder(seed).tables()


def write(
    output_dir: Path,
    rows_by_table: Mapping[str, Sequence[tuple]],
    part: str | None = None,
) -> str:
    """Write each table as a single Parquet file, or as the part file ``part`` in the table's directory."""
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        path = output_dir / f"{name}.parquet"
        if part is not None:
            path.mkdir(parents=True, exist_ok=True)
            path /= f"{part}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            ),
            path,
        )
    return str(output_dir)


class _TableBuilder(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        pick = self.choice
        return {
            "stg_customers": self.staged(
                lambda: (self.key(), pick(NAMES), pick(CITIES), pick(PHONES))
            ),
            "stg_employees": self.staged(
                lambda: (
                    self.key(),
                    pick(NAMES),
                    pick(DEPARTMENTS),
                    pick(DATES),
                    pick(FLAGS),
                )
            ),
            "stg_products": self.staged(
                lambda: (self.key(), pick(NAMES), pick(AMOUNTS), self.key())
            ),
            "stg_orders": self.staged(
                lambda: (self.key(), self.key(), pick(DATES), pick(AMOUNTS))
            ),
            "stg_shipments": self.staged(self.shipment),
            "dbf_files": self.uploads(),
            "hex_dumps": [self.dump(dump_id) for dump_id in range(-3, 40)],
            "run_reports": [
                (report_id, self.site(), self.moment(), self.report())
                for report_id in range(-3, 150)
            ],
            "quality_rules": self.rules(),
            "app_users": [self.user(i * 3 - 20) for i in self.sample(range(200), 200)],
            "migration_files": [
                (name, "SELECT 1;")
                for name in ("1.a.sql", "2.sql", "B.sql", "a.sql", "3.SQL")
            ],
            "schema_versions": [
                (
                    site,
                    version,
                    pick([None, NEW_YEAR, self.moment()]),
                    None,
                    pick(ROLLBACK_TEXTS),
                )
                for site in range(30)
                for version in self.sample(
                    ["1", "2", "3", "a", "B", "é"], self.randint(1, 6)
                )
            ],
            "nation": [(1,), (2,)],
            "part": [(key,) for key in range(1, 90)],
            "customer": [(key, pick([None, 1, 2, 3])) for key in range(1, 90)],
            "supplier": [(key, pick([None, 1, 2, 3])) for key in range(1, 90)],
            "orders": [(key, self.key()) for key in range(1, 90)],
            "lineitem": [
                (
                    self.key() or 1,
                    self.key(),
                    self.key(),
                    pick([None, 1, 2]),
                    pick([None, 1.0, float("nan")]),
                )
                for _ in range(600)
            ],
            "dbf_altered_files": self.uploads(),
        }

    def key(self) -> int | None:
        return self.choices(
            [1, None, self.choice(EXTREME_IDS), self.randint(2, 100)], [33, 7, 5, 55]
        )[0]

    def site(self) -> int:
        return self.choices([1, -2, 2**40, self.randint(3, 12)], [33, 5, 5, 57])[0]

    def moment(self) -> datetime:
        return self.choice(
            [
                self.choice(EDGE_TIMESTAMPS),
                NEW_YEAR + timedelta(days=self.uniform(0, 365)),
            ]
        )

    def user(self, row_no: int) -> tuple:
        username = self.choice([*NAMES, f"u{self.key()}"])
        email = self.choice([None, "", "e" * 256, f"e{self.key()}"])
        return (
            row_no,
            self.key(),
            username,
            email,
            self.choice([None, -1, 0, 30]),
            self.choice([None, self.moment()]),
        )

    def staged(self, make_values) -> list[tuple]:
        records = [
            (i**3, self.site(), self.moment(), *make_values()) for i in range(-20, 280)
        ]
        rows = records + self.choices(records, k=30) + records[:1] * 20
        return self.sample(rows, len(rows))

    def shipment(self) -> tuple:
        pick = self.choice

        def pick_mostly_null(values: Sequence) -> object:
            return pick([None, None, None, pick(values)])

        ids = (
            self.key(),
            pick([None, self.key(), self.randint(2, 100)]),
            pick([None, 1, self.key()]),
            self.key(),
        )
        location = pick([None, "", "Z1"]), pick(CITIES), pick([None, "", "North"])
        carrier = (
            pick([None, "C1"]),
            pick([None, "", "Post"]),
            pick(["AIR", "AIR", "ROAD", ""]),
        )
        measures = pick(DATES), pick(AMOUNTS), pick(AMOUNTS), pick(FLAGS)
        sparse_fields = (
            pick_mostly_null(NAMES),
            pick_mostly_null(PHONES),
            pick_mostly_null(["", "7"]),
            pick_mostly_null(["a\nb"]),
            None,
        )
        return *ids, pick(NAMES), *location, *carrier, *measures, *sparse_fields

    def file(self, table: str) -> bytes:
        layout = self.choice(DBF_LAYOUTS[table])
        texts_by_type = {"N": NUMBER_TEXTS, "D": DATE_TEXTS, "L": FLAG_TEXTS}

        def make_record() -> tuple:
            fields = [field.split(":") for field in layout.split()]
            values = [
                (
                    self.key()
                    if name.endswith("_ID")
                    else self.choice(texts_by_type.get(type_code.upper(), FIELD_TEXTS))
                )
                for name, type_code, *_ in fields
            ]
            return self.choices([tuple, DeletedRecord], [4, 1])[0](values)

        content = dbf(
            layout,
            [
                make_record()
                for _ in range(self.choices([0, 1, 8, 45, 700], [2, 3, 10, 4, 0.6])[0])
            ],
            declared=self.choice([None, None, 2**32 - 1]),
            code_page_mark=self.choice([0, 1, 2, 3]),
            header_padding=self.choice([0, 0, 263]),
            record_padding=self.choice([0, 0, 0, 0, 0, 0, 2, 2, -1]),
            tail=self.choice([b"", b"\x1a", b"\x1a\x1a"]),
        )
        corrupted = [content[:-3], content[:40], b"", content.replace(b"\r", b" ")]
        return self.choices([content, *corrupted], [20, 2, 1, 1, 1])[0]

    def uploads(self) -> list[tuple]:
        files = [
            (
                f"{self.choice([table, table.upper()])}.{self.choice(['dbf', 'DbF'])}",
                self.file(table),
            )
            for table in [*DBF_LAYOUTS] * 12
        ]
        files += self.choices(files, k=20)
        files += [
            ("ruin.dbf", b"\x03"),
            ("bare.dbf", dbf("A:C:1")),
            ("blank.dbf", dbf(":C:1")),
        ]
        files += [("orders.dbf.bak", files[0][1])]
        files += [
            ("", b"x"),
            ("..", b"x"),
            ("../../escape.txt", b"x"),
            (".hidden.dbf", dbf("A:N:2", [[1]])),
        ]
        return [
            (i * 7 - 30, self.randint(1, 3), self.site(), name, self.moment(), content)
            for i, (name, content) in enumerate(files)
        ]

    def dump(self, dump_id: int) -> tuple:
        digits = self.file("products").hex(self.choice([" ", "\n"]), self.randint(1, 9))
        texts = [
            digits,
            digits.upper().replace("\n", "\r\n"),
            digits + "0",
            digits + "\t\t",
            "zz",
            "éé",
            "",
        ]
        text = self.choices(texts, [8, 8, 1, 1, 1, 1, 1])[0]
        names = ["products.hex", "PRODUCTS.Hex", "orders.hex", "products.hex.old"]
        return dump_id, self.choices(names, [6, 6, 1, 1])[0], text

    def report(self) -> str | None:
        pick = self.choice

        def make_sparse_dict(**fields: object) -> dict:
            return {
                name: pick([value] * 6 + [None])
                for name, value in fields.items()
                if self.random() > 0.1
            }

        table_names = ["orders", "Orders", "customers", "é😀", ""]
        details = [
            "Score: 50",
            "Score: x Score: 051/100",
            "Score: 99999999999",
            "score: 7",
            "naïve ✅ 😀",
        ]
        document = make_sparse_dict(
            start_time=pick(["2024-01-01", "2024-02-01", "2024-03-01", ""]),
            migration_stats={
                name: make_sparse_dict(
                    rows=pick([0, 7, 2**40]), status=pick(["✅ done", ""])
                )
                for name in self.sample(table_names, self.randint(0, 4))
            },
            errors=[
                make_sparse_dict(
                    context=pick("ab"), error=pick(["x", "Y", ""]), time=pick("12")
                )
                for _ in range(self.randint(0, 2))
            ],
            data_quality_issues=[
                make_sparse_dict(
                    table=pick(table_names),
                    type=pick(["NDS_SCORE", "DUPLICATE_PK"]),
                    details=pick(details),
                )
                for _ in range(self.randint(0, 5))
            ],
            unknown=[1, {"a": 2}],
        )
        body = json.dumps(
            document, indent=pick([None, 2]), ensure_ascii=pick([True, False])
        )
        return self.choices(
            [body, body[:-1], body + "{}", f"[{body}]", "{}", "null", "7", "", None],
            [30, *[1] * 8],
        )[0]

    def rules(self) -> list[tuple]:
        pick = self.choice
        columns = [
            ("customers", "NAME"),
            ("Customers", "cust_id"),
            ("ORDERS", "amount"),
            ("orders", "order_dt"),
        ]
        columns += [("orders", "rec_seq"), ("nowhere", "x")]
        return [
            (
                rule_id,
                *pick(columns),
                pick(
                    [
                        "required",
                        "range",
                        "regex",
                        "enum",
                        "regex",
                        "enum",
                        "Required",
                        None,
                    ]
                ),
            )
            + (
                pick([None, Decimal("0.5")]),
                pick([None, Decimal("50")]),
                pick([None, "", "^[A-Z]", "n", "(["]),
            )
            + (
                pick([None, [], [None], ["Ann", None, ""]]),
                pick([None, "", "It's 100% \\ wrong"]),
            )
            for rule_id in range(150)
        ]
