"""Tests for the data marts, mostly using small inputs with hand-computed results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import STATEMENTS, assert_matches_sql, assert_same_rows, fetch_rows
from tests.made_up import (
    CAPEX,
    CAPITAL,
    INTEREST,
    NON_TAX,
    STAFF,
    TAX,
    UNMAPPED_CODE,
    make_ledger_row,
    month,
)
from townledger.errors import InputError
from townledger.plans import marts
from townledger.sources.store import Store


def test_surplus_excludes_capital_and_includes_unclassified_amounts(spark, tables):
    incomes = {TAX: 10e6, NON_TAX: 4e6, CAPITAL: 70e6, UNMAPPED_CODE: 2e6}
    expenses = {STAFF: 5e6, CAPEX: 30e6, 0: 0.5e6}
    data_dir = tables(
        incomes=[make_ledger_row("A", "2024-03", *entry) for entry in incomes.items()]
        + [make_ledger_row("A", "2024-03", TAX, 10e6, fund_typ="C")],
        expenses=[
            make_ledger_row("A", "2024-03", *entry) for entry in expenses.items()
        ],
    )
    [report] = marts.budget_mart_build(spark, data_dir).collect()
    assert (report.total_revenues, report.unclassified, report.current_surplus) == (
        14,
        1.5,
        10.5,
    )
    assert (report.capital_revenues, report.capex, report.staff_costs) == (70, -30, -5)
    assert (report.interest, report.other_opex) == (0, None)


def test_null_amount_invalidates_its_category_but_not_totals(spark, tables):
    data_dir = tables(
        incomes=[
            make_ledger_row("A", "2024-03", *entry)
            for entry in [(TAX, 1e6), (TAX, None), (NON_TAX, 3e6)]
        ],
        expenses=[
            make_ledger_row("A", "2024-03", INTEREST, amount) for amount in (1e6, None)
        ],
    )
    [report] = marts.budget_mart_build(spark, data_dir).collect()
    assert (report.tax_revenues, report.interest) == (None, 0)
    assert (report.total_revenues, report.current_surplus) == (3, 3)


def test_csv_and_parquet_inputs_produce_same_mart(spark, sample_dir, tmp_path):
    for name in ("incomes", "expenses", "budget_categories"):
        source_pdf = pq.read_table(Path(sample_dir, f"{name}.parquet")).to_pandas(
            integer_object_nulls=True
        )
        reordered_pdf = source_pdf.rename(columns=str.upper).iloc[:, ::-1]
        text = reordered_pdf.to_csv(index=False, na_rep="NA", lineterminator="\r\n")
        (tmp_path / f"{name}.csv").write_bytes(text.removesuffix("\r\n").encode())
    assert_matches_sql(
        marts.budget_mart_build(spark, str(tmp_path)), "budget_mart_build", sample_dir
    )


@pytest.mark.parametrize(
    "table, column", [("expenses", "cod_cons_ek"), ("budget_categories", "break_end")]
)
def test_missing_column_raises_before_writing_output(spark, tables, out, table, column):
    data_dir = tables()
    [file] = Path(data_dir, f"{table}.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns(column), file)
    with pytest.raises(InputError, match=f"{table} lacks the column.* {column}"):
        marts.budget_mart_build(spark, data_dir, out)
    assert not Path(out).exists()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="neither incomes.parquet nor incomes.csv"):
        marts.budget_mart_build(spark, str(tmp_path))


def test_rerun_overwrites_mart(spark, tables, out):
    for city in "AB":
        marts.budget_mart_build(
            spark, tables(incomes=[make_ledger_row(city, "2024-03", TAX, 1.0)]), out
        )
    assert [row.city for row in Store(spark, out).read("budget_mart").collect()] == [
        "B"
    ]


def test_detailed_mart_derives_pivot_columns_from_lookup(spark, tables, out):
    data_dir = tables(
        incomes=[
            make_ledger_row("A", "2024-03", 8, 1e6),
            make_ledger_row("A", "2024-03", 40, 2e6),
        ],
        expenses=[
            make_ledger_row("A", "2024-03", 120, 3e6),
            make_ledger_row("A", "2024-03", UNMAPPED_CODE, 4e6),
        ],
    )
    marts.detailed_category_mart(spark, data_dir, out)
    assert Store(spark, out).read("detailed_mart").first().asDict() == {
        "city": "A",
        "rep_period": month("2024-03"),
        "inc_never_used": None,
        "inc_levies": None,
        "inc_fees_fines_own": 1,
        "inc_grants": 2,
        "inc_unclassified": None,
        "exp_wages_goods": None,
        "exp_wages_goods_": -3,
        "exp_grants": None,
        "exp_unclassified": -4,
    }


def test_city_name_variants_merge_into_one_series(spark, tables):
    data_dir = tables(
        incomes=[
            make_ledger_row("Alpha", "2024-02", TAX, 1e6, cod_budget="1"),
            make_ledger_row("alpha", "2024-03", TAX, 2e6, cod_budget="1"),
            make_ledger_row("Beta", "2024-03", TAX, 4e6, cod_budget="2"),
            make_ledger_row("Gamma", "2024-03", TAX, 8e6, cod_budget="3"),
            make_ledger_row(None, "2024-03", TAX, 16e6, cod_budget="1"),
        ],
        city_codes=[("alpha", "2")],
    )
    assert_same_rows(
        marts.merged_city_mart(spark, data_dir).select(
            "city", "rep_period", "total_revenues"
        ),
        [
            ("Alpha", month("2024-02"), 1.0),
            ("Alpha", month("2024-03"), 6.0),
            ("Gamma", month("2024-03"), 8.0),
            (None, month("2024-03"), 16.0),
        ],
    )


def test_merged_mart_matches_budget_mart_with_canonical_city_names(spark, tables):
    edge_case_tables = made_up.make_edge_case_tables(seed=2)
    data_dir = tables(**edge_case_tables)
    majority_links_sql = """
        SELECT city, cod_budget FROM total_fund WHERE city IS NOT NULL
        GROUP BY city, cod_budget, rep_period
        QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY cod_budget, rep_period)"""
    links_dir = tables(
        city_codes=edge_case_tables["city_codes"]
        + fetch_rows(majority_links_sql, data_dir)
    )
    canonical_names = {
        row[0]: row[1]
        for row in fetch_rows(STATEMENTS["city_identity_groups"], links_dir)
    }
    assert len(set(canonical_names.values())) < len(canonical_names)
    canonical_ledgers = {
        table: [
            row | {"city": canonical_names.get(row["city"], row["city"])}
            for row in edge_case_tables[table]
        ]
        for table in ("incomes", "expenses")
    }
    merged_df = marts.merged_city_mart(spark, data_dir).drop(
        "name_count", "merged_names"
    )
    assert_matches_sql(merged_df, "budget_mart_build", tables(**canonical_ledgers))


def test_mislabelled_row_does_not_merge_cities_and_aliases_are_listed(spark, tables):
    valid_rows = [
        make_ledger_row("A", "2024-03", code, 1e6, cod_budget="1")
        for code in (TAX, NON_TAX)
    ]
    mislabelled_rows = [
        make_ledger_row("B", "2024-03", 1, 1e6, cod_budget="1", fund_typ=fund)
        for fund in "TCCC"
    ]
    alias_row = make_ledger_row("b", "2024-03", TAX, 4e6, cod_budget="2")
    data_dir = tables(
        incomes=[*valid_rows, *mislabelled_rows, alias_row],
        city_codes=[("A", "1"), ("B", "2")],
    )
    merged_df = marts.merged_city_mart(spark, data_dir)
    assert_same_rows(
        merged_df.select("city", "total_revenues", "name_count", "merged_names"),
        [("A", 2.0, 1, []), ("B", 5.0, 2, ["b"])],
    )


def test_category_totals_include_duplicates_and_separate_unclassified_amounts(
    spark, tables
):
    incomes = [
        make_ledger_row("A", "2024-03", code, 1e6)
        for code in (10, 11, 11, 50, 51, 0, None)
    ]
    incomes += [
        make_ledger_row("A", "2024-03", TAX, 9e6, fund_typ="t"),
        make_ledger_row(None, "2024-03", TAX, None),
    ]
    expenses = [
        make_ledger_row("A", "2024-03", code, 2e6)
        for code in (STAFF, 125, 175, UNMAPPED_CODE)
    ]
    assert_same_rows(
        marts.category_totals(spark, tables(incomes=incomes, expenses=expenses)).drop(
            "rep_period"
        ),
        [
            ("A", "INC", "Tax revenues", 1, 1.0),
            ("A", "INC", "Non-tax revenues", 2, 3.0),
            ("A", "INC", None, None, 3.0),
            ("A", "EXP", "Staff costs", 5, -2.0),
            ("A", "EXP", "Other opex", 7, -4.0),
            ("A", "EXP", None, None, -2.0),
            (None, "INC", "Tax revenues", 1, None),
        ],
    )


def test_expense_only_month_has_zero_total_revenues(spark, tables):
    data_dir = tables(expenses=[make_ledger_row(None, "2024-03", STAFF, 2e6)])
    common_values = (None, month("2024-03"), None, None, None)
    assert marts.total_revenues_publish(spark, data_dir).collect() == [
        (*common_values, 0)
    ]
    expense_values = (-2, None, None, None, None, 0, None)
    assert marts.current_surplus_publish(spark, data_dir).collect() == [
        (*common_values, *expense_values, -2)
    ]


def test_classified_ledger_preserves_amounts_and_adds_coarse_and_detailed_categories(
    spark, tables
):
    null_fund_row = make_ledger_row("A", "2024-03", 8, 1.5, fund_typ=None)
    data_dir = tables(
        incomes=[
            null_fund_row,
            null_fund_row,
            make_ledger_row("A", "2024-03", 46, None),
        ],
        expenses=[make_ledger_row("A", "2024-03", code, 2.0) for code in (181, -4)],
    )
    assert_same_rows(
        marts.classified_ledger(spark, data_dir).drop(
            "city", "rep_period", "cod_budget"
        ),
        [
            *[("INC", None, 8, 1.5, "Tax revenues", "Fees, fines (own)")] * 2,
            ("INC", "T", 46, None, "Non-tax revenues", None),
            ("EXP", "T", 181, 2.0, None, "Grants"),
            ("EXP", "T", -4, 2.0, None, None),
        ],
    )


def test_supports_lookup_with_more_than_64_categories(spark, tables):
    lookup = [("INC", f"Levy {n}", n, n) for n in range(1, 70)] + [
        ("INC", "Tax revenues", 70, 70)
    ]
    entries = [(6, None), (6, 8e6), (67, None), (67, 4e6), (3, 2e6), (70, 1e6)]
    incomes = [make_ledger_row("A", "2024-03", *entry) for entry in entries]
    mart_df = marts.budget_mart_build(
        spark, tables(incomes=incomes, budget_categories=lookup)
    )
    assert mart_df.select("tax_revenues", "current_surplus").collect() == [(1, 3)]
