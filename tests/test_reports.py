"""Test run report parsing and audit text output. The malformed reports are synthetic."""

from __future__ import annotations

from rehouse.operators.frames import literal_frame
from rehouse.plans.reporting import write_audit_texts
from rehouse.sources.run_reports import parse_reports, read_report_folder
from tests.helpers import assert_rows_equal, write_tree

VALID_REPORTS = [
    "{}",
    ' {\n"errors": null, "more": [1]\n}\n',
    '{"start_time": null, "migration_stats": {"t": {}}}',
]
MALFORMED_REPORTS = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"text"',
        "{",
        "{} {}",
        "{}}",
        '{}, "more": 1',
        "{'errors': []}",
    ),
    *(
        '{"start_time": 5}',
        '{"errors": {}}',
        '{"errors": [7]}',
        '{"data_quality_issues": [{"table": {}}]}',
    ),
    *(
        '{}], "x": [1',
        '{}], "is_whole": true} junk',
        '{}], "values": [{}, {}',
        "{}, {}",
        '{"normalization_stats": 5}',
    ),
    '{"migration_stats": []}',
    '{"migration_stats": {"t": {"rows": "7"}}}',
    '{"migration_stats": {"t": {"rows": 0.5}}}',
]


def test_only_single_json_object_matching_schema_is_readable(spark):
    reports_df = literal_frame(
        spark,
        [(body, body) for body in VALID_REPORTS + MALFORMED_REPORTS],
        "given string, body string",
    )
    expected = [
        (body, body in VALID_REPORTS) for body in VALID_REPORTS + MALFORMED_REPORTS
    ]
    assert_rows_equal(
        parse_reports(reports_df).select("given", "is_readable"), expected
    )


def test_loads_preserve_order_and_keep_last_entry_per_table(spark):
    body = '{"migration_stats": {"z": {"rows": 1}, "none": null, "a": {"status": "x"}, "z": {"rows": 2}}}'
    report = parse_reports(literal_frame(spark, [(body,)], "body string")).first()
    assert report.loads == [("z", 2, "OK"), ("a", 0, "x")]


def test_writes_audit_texts_only_for_readable_reports(spark, tmp_path, caplog):
    report = """{
        "migration_stats": {"stock": {"rows": 3, "status": "✅ done"}},
        "data_quality_issues": [{"table": "straße", "type": "ODD", "details": "é 😀"}]
    }"""
    input_dir = write_tree(
        tmp_path / "in", {"a/report.json": report, "b/report.json": report[:-1]}
    )
    write_audit_texts(read_report_folder(spark, input_dir), str(tmp_path / "out"))
    assert [path.read_text("utf-8") for path in (tmp_path / "out").rglob("*.txt")] == [
        "Execution Date: N/A\nStatus: SUCCESS\nstock | 3 | [OK] done\n[STRASSE] ODD: é ?\n"
    ]
    assert "1 run reports are unreadable" in caplog.text
