"""Tests for the loan and financing jobs, using inputs small enough to verify by hand."""

from tests.compare import assert_same_rows
from tests.made_up import STAFF, TAX, make_ledger_row, month
from townledger.plans import financing

CODES = [("A", "01"), ("A", "02")]


def make_financing_row(
    budget: str, period: str, amount: float | None, code: int | None = 1, **overrides
) -> dict:
    keys = dict(cod_budget=budget, rep_period=period, fund_typ="T")
    return keys | dict(cod_fina=code, cod_cred_kk=code, fakt_amt=amount) | overrides


def test_city_assignment_flags_malformed_periods_and_unknown_budgets(spark, tables):
    debts = [make_financing_row("01", "03.2024", 1.0)] * 2 + [
        make_financing_row("1", "03.2024", 2.0)
    ]
    credits = [
        make_financing_row("01", " 03.2024", 3.0),
        make_financing_row("1", "13.2024", None),
    ]
    data_dir = tables(financing_debts=debts, credits=credits, city_codes=CODES)
    assigned_df = financing.budget_city_assignment(spark, data_dir)
    assert_same_rows(
        assigned_df.select("dataset", "city", "rep_period", "fakt_amt", "status"),
        [
            *[("financing_debts", "A", month("2024-03"), 1.0, "ok")] * 2,
            ("financing_debts", None, month("2024-03"), 2.0, "unknown_budget"),
            ("credits", "A", None, 3.0, "bad_period"),
            ("credits", None, None, None, "bad_period"),
        ],
    )


def test_balance_is_exact_to_the_cent_and_loans_are_optional(spark, tables):
    data_dir = tables(
        incomes=[
            make_ledger_row(city, "2024-03", TAX, amount)
            for city in "ABC"
            for amount in (0.1, 0.2)
        ],
        expenses=[make_ledger_row(city, "2024-03", STAFF, 0.4) for city in "ABC"],
        credits=[
            make_financing_row("01B", "03.2024", 0.01),
            make_financing_row("01A", "3.2024", 5.0),
        ],
        financing_debts=[
            make_financing_row(f"01{city}", "03.2024", amount)
            for city, amount in zip("ABC", (0.1, 0.1, None))
        ],
    )
    assert_same_rows(
        financing.overall_balance_financing(spark, data_dir).drop("rep_period"),
        [
            ("01A", 0.3, 0.4, None, 0.1, 0.0, "balanced"),
            ("01B", 0.3, 0.4, 0.01, 0.1, -0.01, "unbalanced"),
            ("01C", 0.3, 0.4, None, None, -0.1, "incomplete"),
        ],
    )


def test_net_lending_splits_by_sign_and_groups_unknown_budgets_under_null_city(
    spark, tables
):
    credits = [
        make_financing_row(budget, "03.2024", amount)
        for budget, amount in [("01", 5e6), ("01", -1e6), ("02", -1e6)]
    ]
    credits += [
        make_financing_row("9", "03.2024", None),
        make_financing_row("01", "03.2024", 9e6, fund_typ="S"),
    ]
    assert_same_rows(
        financing.net_lending(spark, tables(credits=credits, city_codes=CODES)).drop(
            "rep_period"
        ),
        [("A", 5.0, 2.0, 3.0, 2), (None, 0.0, 0.0, 0.0, 1)],
    )


def test_financing_uses_latest_month_per_budget_and_accumulates_across_year_gaps(
    spark, tables
):
    debts = [
        make_financing_row("01", "03.2021", 9e6, code=2),
        make_financing_row("01", "12.2021", 2e6, zat_amt=3e6),
        make_financing_row("02", "06.2021", 1e6),
        make_financing_row("02", "07.2021", 9e6, code=None),
        make_financing_row("01", "01.2023", -0.5e6),
        make_financing_row("9", "01.2023", 9e6),
    ]
    assert_same_rows(
        financing.debt_financing_by_code(
            spark, tables(financing_debts=debts, city_codes=CODES)
        ),
        [("A", 2021, 1, 3.0, 3.0, 3.0), ("A", 2023, 1, 0.0, -0.5, 2.5)],
    )
