"""Declared schemas of the input tables.

Types are never inferred from CSV: a budget code read as a number would lose its leading zero.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from townledger.categories import EXPENSE, INCOME

TEXT = StringType()
NUMBER = DoubleType()
CODE = LongType()
DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_INCOME_COLUMNS = dict(
    city=TEXT,
    rep_period=DATE,
    fund_typ=TEXT,
    cod_budget=TEXT,
    cod_inco=CODE,
    name_inc=TEXT,
    zat_amt=NUMBER,
    plans_amt=NUMBER,
    fakt_amt=NUMBER,
    done_corr_year_pct=NUMBER,
)

_CATEGORY_LOOKUP_SCHEMA = _build_schema(
    categ=TEXT, name_type=TEXT, break_start=CODE, break_end=CODE
)

SCHEMAS = {
    "incomes": _build_schema(**_INCOME_COLUMNS),
    "expenses": _build_schema(
        city=TEXT,
        rep_period=DATE,
        fund_typ=TEXT,
        cod_budget=TEXT,
        cod_cons_ek=CODE,
        cod_cons_ek_name=TEXT,
        zat_amt=NUMBER,
        plans_amt=NUMBER,
        fakt_amt=NUMBER,
        fakt_v2mb_amt=NUMBER,
        faktsik_amt=NUMBER,
        faktsik_v2mb_amt=NUMBER,
        faktspp_amt=NUMBER,
        faktspp_v2mb_amt=NUMBER,
        faktsid_amt=NUMBER,
        faktsid_v2mb_amt=NUMBER,
        done_corr_year_pct=NUMBER,
    ),
    "financing_debts": _build_schema(
        rep_period=TEXT,
        fund_typ=TEXT,
        cod_budget=TEXT,
        cod_fina=CODE,
        name_fin=TEXT,
        zat_amt=NUMBER,
        fakt_amt=NUMBER,
        done_corr_year_pct=NUMBER,
    ),
    "credits": _build_schema(
        rep_period=TEXT,
        fund_typ=TEXT,
        cod_budget=TEXT,
        cod_cred_kk=CODE,
        cod_cred_kk_name=TEXT,
        zat_amt=NUMBER,
        plans_amt=NUMBER,
        fakt_amt=NUMBER,
        faktbn_amt=NUMBER,
        done_corr_year_pct=NUMBER,
    ),
    "city_indicators": _build_schema(
        city=TEXT, rep_period=DATE, income=NUMBER, core_income=NUMBER, op_surplus=NUMBER
    ),
    "income_revisions": _build_schema(
        revision_id=CODE,
        received_at=TimestampNTZType(),
        withdrawn=BooleanType(),
        **_INCOME_COLUMNS
    ),
    "report_files": _build_schema(
        file_id=CODE,
        received_at=TimestampNTZType(),
        budget_item=TEXT,
        sender=TEXT,
        rep_period=DATE,
        body=TEXT,
    ),
    "city_codes": _build_schema(city=TEXT, value=TEXT),
    "city_residents": _build_schema(
        city=TEXT, count_year=IntegerType(), residents=LongType()
    ),
    "price_index": _build_schema(rep_period=DATE, price_level=NUMBER),
    "budget_categories": _CATEGORY_LOOKUP_SCHEMA,
    "budget_categories_l2": _CATEGORY_LOOKUP_SCHEMA,
    "variable_types": _build_schema(
        budget_item=TEXT,
        classification_type=TEXT,
        variable=TEXT,
        description=TEXT,
        col_type=TEXT,
    ),
}

# Datasets reported by each budget, using their lowercased data dictionary names.
DATASETS = ("incomes", "expenses", "financing_debts", "credits")

# Each ledger's table name and its mapping from common aliases to source column names.
LEDGERS = {
    INCOME: ("incomes", {"code": "cod_inco", "line_name": "name_inc"}),
    EXPENSE: ("expenses", {"code": "cod_cons_ek", "line_name": "cod_cons_ek_name"}),
}
