"""Tests for the raw export intake jobs, using synthetic malformed files and hand-computed results."""

from datetime import datetime

from tests.compare import assert_same_rows
from tests.made_up import TAX, export, make_ledger_row, month
from townledger.plans import intake


def test_quarantine_records_line_number_and_first_validation_error(spark, tables):
    lines = [
        '09.2024,T,01,5,"1',
        "",
        "9.2024,T,,5,x",
        "09.2024,T,NA,5,x",
        "09.2024,T,01,5,1.",
    ]
    file = export(1, "2024-10-01", *lines, "09.2024,T,01,5,1")
    rejected_df = intake.report_files_quarantine(
        spark, tables(report_files=[file, file])
    )
    reasons = {2: "shape", 4: "period", 5: "budget", 6: "number"}
    assert_same_rows(
        rejected_df,
        [(1, n, "INCOMES", reason, lines[n - 2]) for n, reason in reasons.items()],
    )


def test_header_drift_compares_column_names_and_ignores_order(spark, tables):
    headers = ['﻿"B",A,A,\r', "b,A,Z"]
    files = [
        export(n, "2024-10-01", "1", header=header) for n, header in enumerate(headers)
    ]
    variables = [("INCOMES", "NA", name, "", "c") for name in "AB"]
    data_dir = tables(
        report_files=[*files, export(2, "2024-10-01", body=None)],
        variable_types=variables,
    )
    assert_same_rows(
        intake.report_header_drift(spark, data_dir),
        [(1, "INCOMES", ["B"], ["Z", "b"]), (2, "INCOMES", ["A", "B"], [])],
    )


def test_non_reporting_cities_missing_months_and_invalid_files_are_overdue(
    spark, tables
):
    valid_line = "10.2024,T,01,5,1.00"
    expense_kwargs = dict(budget_item="EXPENSES")
    files = [
        export(1, "2024-11-02", valid_line),
        *[export(2, "2024-11-05", valid_line, **expense_kwargs)] * 2,
        export(3, "2024-11-01", sender="Broken", body=None),
        export(4, "2024-11-01", sender="Broken", body="<html>\nbusy", **expense_kwargs),
        export(5, "2024-12-11", valid_line, sender="Broken"),
    ]
    data_dir = tables(
        report_files=files,
        city_codes=[("Silent", "7")],
        incomes=[make_ledger_row("A", "2024-11", TAX, 1.0)],
    )
    october = month("2024-10")
    november = month("2024-11")
    assert_same_rows(
        intake.sender_timeliness(spark, data_dir, as_of="2024-12-10"),
        [
            ("A", october, "complete", datetime(2024, 11, 5), 5, None, 0),
            ("A", november, "awaiting_expenses", None, None, 10, 0),
            ("Broken", october, "awaiting_both", None, None, 40, 2),
            ("Broken", november, "awaiting_both", None, None, 10, 0),
            ("Silent", october, "awaiting_both", None, None, 40, 0),
            ("Silent", november, "awaiting_both", None, None, 10, 0),
        ],
    )
