"""Tests for the budget structure jobs, using small inputs that can be verified by hand."""

from tests.compare import assert_same_rows
from tests.made_up import (
    CAPEX,
    INTEREST,
    NON_TAX,
    STAFF,
    TAX,
    TRANSFER,
    split_by_ledger,
    make_ledger_row,
    month,
)
from townledger.plans import structure

MARCH = "2024-03"


def test_fiscal_ratios_require_positive_revenues_and_interest_paid(spark, tables):
    amounts = {TAX: 6, TRANSFER: 2, STAFF: 4, CAPEX: 1, INTEREST: 2}
    rows = [
        make_ledger_row("A", MARCH, code, amount * 1e6)
        for code, amount in amounts.items()
    ]
    rows += [
        make_ledger_row("B", MARCH, TAX, 1e6),
        make_ledger_row("B", MARCH, STAFF, None),
    ]
    rows += [make_ledger_row(None, MARCH, INTEREST, 1e6)]
    assert_same_rows(
        structure.fiscal_ratios(spark, tables(**split_by_ledger(*rows))).drop(
            "rep_period"
        ),
        [
            ("A", 0.25, 0.25, 0.5, 0.125, 2.0),
            ("B", 1.0, 0.0, 0.0, 0.0, None),
            (None, None, None, None, None, 0.0),
        ],
    )


def test_per_resident_indicators_use_latest_population_and_rank_ties_equally(
    spark, tables, as_if_large
):
    revenues = {"A": 300.0, "B": 30.0, "C": 1.0, "Late": 1.0, None: 1.0}
    rows = [
        make_ledger_row(city, MARCH, TAX, amount) for city, amount in revenues.items()
    ]
    rows += [
        make_ledger_row("A", MARCH, CAPEX, 60.0),
        make_ledger_row("C", MARCH, STAFF, 4.0),
    ]
    populations = [
        ("A", 2021, 99),
        ("A", 2023, 20),
        ("A", 2023, 30),
        ("A", 2024, 0),
        ("A", 2024, None),
    ]
    populations += [
        ("B", 2024, 3),
        ("B", 2024, 3),
        ("C", 2024, 1),
        ("Late", 2025, 1),
        (None, 2024, 1),
    ]
    data_dir = tables(**split_by_ledger(*rows), city_residents=populations)
    assert_same_rows(
        structure.per_resident_indicators(spark, data_dir).drop("rep_period"),
        [
            ("A", 2023, 30, 10.0, 2.0, 10.0, 1, 2, 1),
            ("B", 2024, 3, 10.0, 0.0, 10.0, 1, 3, 1),
            ("C", 2024, 1, 1.0, 4.0, -3.0, 3, 1, 3),
            ("Late", *[None] * 8),
            (None, *[None] * 8),
        ],
    )


def test_regional_rollup_counts_budget_shared_by_two_cities_once(spark, tables):
    rows = [
        ("A", "011", 1e6),
        (None, "011", 2e6),
        ("A", "012", None),
        ("A", "021", 4e6),
    ]
    expenses = [
        make_ledger_row(city, MARCH, STAFF, amount, cod_budget=code)
        for city, code, amount in rows
    ]
    rollup_df = structure.regional_rollup(spark, tables(expenses=expenses))
    assert_same_rows(
        rollup_df.drop("rep_period", "categ", "category"),
        [
            ("city", "01", "A", -1.0, 2),
            ("city", "01", None, -2.0, 1),
            ("city", "02", "A", -4.0, 1),
            ("region", "01", None, -3.0, 2),
            ("region", "02", None, -4.0, 1),
            ("nation", None, None, -7.0, 3),
        ],
    )


def test_revenue_concentration_uses_positive_sources_in_latest_month_of_year(
    spark, tables
):
    code_amounts = [(7, 4.0), (3, 2.0), (3, 2.0), (9, 2.0), (8, -5.0), (None, 9.0)]
    rows = [make_ledger_row("A", MARCH, *code_amount) for code_amount in code_amounts]
    rows += [
        make_ledger_row("A", "2024-02", 1, 50.0),
        make_ledger_row("A", "2024-04", 1, None),
        make_ledger_row("B", MARCH, 1, 0.0),
    ]
    assert_same_rows(
        structure.revenue_concentration(spark, tables(incomes=rows)),
        [("A", month(MARCH), 3, 3, 0.4, 0.36, 2)],
    )


def test_special_fund_bank_inclusive_amounts_fall_back_to_base_amounts(spark, tables):
    rows = [
        make_ledger_row(
            "A", MARCH, STAFF, 0.0, fund_typ="S", faktsik_amt=1e6, faktsik_v2mb_amt=5e6
        ),
        make_ledger_row(
            "A", MARCH, STAFF, 0.0, fund_typ="S", faktsik_amt=2e6, faktspp_amt=1e6
        ),
        make_ledger_row("A", MARCH, STAFF, 0.0, faktsid_amt=9e6),
        make_ledger_row(None, MARCH, STAFF, 0.0, fund_typ="S"),
    ]
    assert_same_rows(
        structure.special_fund_sources(spark, tables(expenses=rows)).drop("rep_period"),
        [
            ("A", "other_funds", 3.0, 7.0, 0.75),
            ("A", "service_fees", 1.0, 1.0, 0.25),
            ("A", "other_own", 0.0, 0.0, 0.0),
            *(
                (None, source, 0.0, 0.0, None)
                for source in ("other_funds", "service_fees")
            ),
            (None, "other_own", 0.0, 0.0, None),
        ],
    )


def test_plan_execution_requires_both_amounts_and_positive_plan(spark, tables):
    amounts = [(TAX, 3e6, 2e6), (TAX, 9e6, None), (TAX, None, 9e6), (NON_TAX, 1e6, 0.0)]
    rows = [
        make_ledger_row("A", MARCH, code, actual, zat_amt=planned)
        for code, actual, planned in amounts
    ]
    rows.append(make_ledger_row("A", MARCH, STAFF, 4e6, zat_amt=4e6))
    assert_same_rows(
        structure.plan_execution(spark, tables(**split_by_ledger(*rows))).drop(
            "city", "rep_period"
        ),
        [
            ("INC", "Tax revenues", 2.0, 3.0, 150.0, True),
            ("INC", "Non-tax revenues", 0.0, 1.0, None, False),
            ("EXP", "Staff costs", 4.0, 4.0, 100.0, False),
        ],
    )


def test_plan_version_spans_gaps_and_ends_on_amount_or_year_change(spark, tables):
    plans = [("2023-01", 5.0), ("2023-02", None), ("2023-04", 5.0), ("2023-04", 1.0)]
    plans += [("2023-05", 7.5), ("2023-12", 5.0), ("2024-01", 5.0)]
    rows = [
        make_ledger_row("A", period, STAFF, 0.0, zat_amt=planned)
        for period, planned in plans
    ]
    history_df = structure.plan_amendment_history(spark, tables(expenses=rows))
    assert_same_rows(
        history_df.drop("cod_budget", "cod_cons_ek"),
        [
            (2023, 1, month("2023-01"), month("2023-04"), 5.0, None),
            (2023, 2, month("2023-05"), month("2023-05"), 7.5, 2.5),
            (2023, 3, month("2023-12"), month("2023-12"), 5.0, -2.5),
            (2024, 1, month("2024-01"), month("2024-01"), 5.0, None),
        ],
    )
