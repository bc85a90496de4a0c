"""Tests for the ledger data quality checks, using inputs small enough to verify by hand."""

from tests.compare import assert_same_rows
from tests.made_up import CAPEX, STAFF, TAX, split_by_ledger, make_ledger_row, month
from townledger.plans import quality

MARCH = "2024-03"


def test_validates_data_dictionary_against_actual_schema(spark, tables):
    variables = [
        ("INCOMES", "NA", "NAME_INC", "", "f"),
        ("INCOMES", "X", "EXTRA", "", "?"),
    ]
    rows = [
        make_ledger_row("A", MARCH, TAX, 1.0, name_inc=name)
        for name in ("", None, None)
    ]
    assert_same_rows(
        quality.dictionary_schema_check(
            spark, tables(incomes=rows, variable_types=variables)
        ),
        [
            ("INCOMES", "NAME_INC", None, "string", 3, 2),
            ("INCOMES", "EXTRA", "X", *[None] * 3),
        ],
    )


def test_reports_category_amounts_lost_to_null_propagation(spark, tables):
    amounts = [("1", 3e6), ("3", None), ("2", None)]
    rows = [
        make_ledger_row("A", MARCH, CAPEX, amount, cod_budget=budget)
        for budget, amount in amounts
    ]
    rows += [
        make_ledger_row(None, MARCH, None, None),
        make_ledger_row("A", MARCH, TAX, 1.0),
    ]
    assert_same_rows(
        quality.null_amount_impact(spark, tables(**split_by_ledger(*rows))).drop(
            "rep_period"
        ),
        [
            ("A", "EXP", "Capex", 3, 2, -3.0, "2", False),
            (None, "INC", None, 1, 1, 0.0, "01None", True),
        ],
    )


def test_classifies_duplicates_as_repeats_or_conflicts(spark, tables):
    amounts = {
        1: [2.0, 2.0, 2.0],
        2: [5.0, None, 1.0],
        3: [None, None],
        4: [1.0],
        None: [1.0, 1.0],
    }
    rows = [
        make_ledger_row("A", MARCH, code, amount, fund_typ=None)
        for code in amounts
        for amount in amounts[code]
    ]
    duplicates_df = quality.duplicate_ledger_lines(spark, tables(incomes=rows))
    assert_same_rows(
        duplicates_df.select("code", "row_count", "kind", "excess_amt"),
        [(1, 3, "repeat", 4.0), (2, 3, "conflict", 1.0), (3, 2, "repeat", None)],
    )


def test_differing_amounts_are_conflicts_regardless_of_their_sum(spark, tables):
    amounts = [
        [0.0, None],
        [-1.0, -2.0, None],
        [1.0, 2.0, 3.0],
        [2.0**56, 0.0],
        [-2.0, -2.0],
    ]
    rows = [
        make_ledger_row("A", MARCH, code, amount)
        for code, group in enumerate(amounts)
        for amount in group
    ]
    duplicates_df = quality.duplicate_ledger_lines(spark, tables(expenses=rows))
    conflicts = [(0, "conflict", 0.0), (1, "conflict", -2.0), (2, "conflict", 3.0)]
    assert_same_rows(
        duplicates_df.select("code", "kind", "excess_amt"),
        [*conflicts, (3, "conflict", 0.0), (4, "repeat", -2.0)],
    )


def test_null_and_empty_keys_form_separate_duplicate_groups(spark, tables):
    keys = [
        (budget, fund) for budget in (None, "", "01") for fund in (None, "", "T", "t")
    ]
    rows = [
        make_ledger_row("A", MARCH, TAX, 1.0, cod_budget=budget, fund_typ=fund)
        for budget, fund in keys
    ]
    assert_same_rows(
        quality.duplicate_ledger_lines(spark, tables(incomes=rows * 2, expenses=rows)),
        [
            ("INC", budget, month(MARCH), fund, TAX, 2, "repeat", 1.0)
            for budget, fund in keys
        ],
    )


def test_reconciles_funds_to_the_cent(spark, tables):
    funds = {
        1: (0.1, 0.2, 0.3),
        2: (1.0, None, 1.01),
        3: (1.0, 2.0, None),
        4: (None, None, 5.0),
    }
    rows = [
        make_ledger_row("A", MARCH, code, a, fund_typ=f)
        for code in funds
        for f, a in zip("CST", funds[code])
    ]
    discrepancies_df = quality.fund_reconciliation(spark, tables(incomes=rows))
    assert_same_rows(
        discrepancies_df.drop("categ", "cod_budget", "rep_period"),
        [
            (2, 1.0, None, 1.01, 0.01, "mismatch"),
            (3, 1.0, 2.0, None, -3.0, "no_total"),
            (4, None, None, 5.0, 5.0, "only_total"),
        ],
    )


def test_distinguishes_misspelled_from_unknown_funds(spark, tables):
    funds = ["T", "t", "t", "\N{CYRILLIC CAPITAL LETTER ES} ", "X", None]
    data_dir = tables(
        expenses=[
            make_ledger_row("A", MARCH, STAFF, 1e6, fund_typ=fund) for fund in funds
        ]
    )
    assert_same_rows(
        quality.unknown_fund_rows(spark, data_dir).drop("city", "rep_period", "categ"),
        [
            ("t", "T", 2, 2.0),
            (funds[3], "C", 1, 1.0),
            ("X", None, 1, 1.0),
            (None, None, 1, 1.0),
        ],
    )


def test_flags_decreasing_amounts_only_within_a_year(spark, tables):
    amounts = [("2023-12", 9.0), ("2024-01", 5.0), ("2024-01", 5.0), ("2024-02", 6.0)]
    amounts += [("2024-03", None), ("2024-05", 5.9)]
    data_dir = tables(
        incomes=[
            make_ledger_row("A", period, TAX, amount) for period, amount in amounts
        ]
    )
    assert quality.falling_line_amounts(spark, data_dir).collect() == [
        ("INC", "01A", TAX, month("2024-05"), month("2024-02"), 5.9, 6.0, 0.1)
    ]


def test_repairs_drop_duplicates_but_keep_distinct_rows_with_null_code(spark, tables):
    rows = [
        make_ledger_row("Apart", MARCH, None, 1e6, name_inc=name)
        for name in ("rent", "fees")
    ]
    rows += [
        make_ledger_row("Twice", MARCH, code, 1e6, name_inc="rent")
        for code in (None, None, TAX, TAX)
    ]
    rows += [make_ledger_row("Fund", MARCH, TAX, 3e6, fund_typ="t")]
    rows += [
        make_ledger_row(city, MARCH, TAX, 4e6, cod_budget="7")
        for city in ("Listed", "listed")
    ]
    data_dir = tables(incomes=rows, city_codes=[("Listed", "7")])
    assert_same_rows(
        quality.repair_impact(spark, data_dir).drop("rep_period"),
        [
            ("Twice", 2.0, 4.0, 1.0, 2.0),
            ("Fund", None, None, 3.0, 3.0),
            ("listed", 4.0, 4.0, None, None),
        ],
    )


def test_checks_percentages_only_for_nonzero_planned_amounts(spark, tables):
    cases = [(4.0, 25.005), (4.0, 27.0), (4.0, None), (0.0, 9.0), (None, 9.0)]
    rows = [
        make_ledger_row("A", MARCH, TAX, 1.0, zat_amt=planned, done_corr_year_pct=pct)
        for planned, pct in cases
    ]
    data_dir = tables(
        incomes=rows, expenses=[make_ledger_row(None, MARCH, STAFF, None, zat_amt=1.0)]
    )
    assert_same_rows(
        quality.reported_percent_audit(spark, data_dir),
        [("INC", "A", 2024, 5, 3, 1, 1, 2.0), ("EXP", None, 2024, 1, 0, 0, 0, None)],
    )


def test_finds_missing_reports_from_city_first_month_to_global_latest(spark, tables):
    rows = [make_ledger_row("A", "2023-12", code, None) for code in (TAX, STAFF)]
    rows += [
        make_ledger_row("A", "2024-01", TAX, 1.0),
        make_ledger_row("B", "2024-02", STAFF, 1.0),
    ]
    rows.append(make_ledger_row(None, "2024-06", TAX, 1.0))
    assert_same_rows(
        quality.missing_reports(spark, tables(**split_by_ledger(*rows))),
        [
            ("A", month("2024-01"), "expenses", month("2023-12")),
            ("A", month("2024-02"), "both", month("2023-12")),
            ("B", month("2024-02"), "incomes", None),
        ],
    )


def test_city_label_must_match_lookup_exactly(spark, tables):
    labels = [("1", "A"), ("1", "a"), ("1", "a"), ("1", None), ("01", "A")]
    rows = [
        make_ledger_row(city, MARCH, TAX, 1.0, cod_budget=budget)
        for budget, city in labels
    ]
    audit_df = quality.city_label_audit(
        spark, tables(incomes=rows, city_codes=[("A", "1")])
    )
    assert_same_rows(
        audit_df.drop("first_period", "last_period"),
        [
            ("1", "a", "A", "different", 2),
            ("1", None, "A", "no_city", 1),
            ("01", "A", None, "unlisted", 1),
        ],
    )
