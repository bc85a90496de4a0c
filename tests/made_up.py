"""Synthetic input tables for the tests. All cities, amounts and malformed files are fictional."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from townledger.functions.csv_text import BYTE_ORDER_MARK
from townledger.lookups.dictionary import DataDictionary
from townledger.lookups.taxonomy import Taxonomy
from townledger.sources.schemas import CODE, DATASETS, NUMBER, SCHEMAS

# One code per coarse category, plus one that no lookup covers.
TAX, NON_TAX, CAPITAL, TRANSFER = 5, 15, 25, 35
STAFF = 105
MATERIALS = 115
OTHER = 125
UTILITY = 135
CAPEX = 145
INTEREST = 155
GRANT = 165
UNMAPPED_CODE = 999

COARSE_CATEGORIES = [
    ("INC", "Tax revenues", 0, 10),
    ("INC", "Non-tax revenues", 11, 20),
    ("INC", "Capital revenues", 21, 30),
    ("INC", "Incoming transfers", 31, 40),
    ("INC", "Non-tax revenues", 41, 50),
    ("EXP", "Staff costs", 0, 110),
    ("EXP", "Purchases of materials", 111, 120),
    ("EXP", "Other opex", 121, 130),
    ("EXP", "Utility payments", 131, 140),
    ("EXP", "Capex", 141, 150),
    ("EXP", "Interest", 151, 160),
    ("EXP", "Outgoing transfers", 161, 170),
    ("EXP", "Other opex", 171, 180),
]
DETAILED_CATEGORIES = [
    ("INC", "Never used", -9, -3),
    ("INC", "Levies", 0, 7),
    ("INC", "Fees, fines (own)", 5, 26),
    ("INC", "Grants", 30, 45),
    ("EXP", "Wages & goods", 0, 117),
    ("EXP", "Wages, goods", 118, 146),
    ("EXP", "Grants", 147, 200),
]
VARIABLE_TYPE_ROWS = [
    (
        name.upper(),
        "NA",
        field.name.upper(),
        "",
        {CODE: "i", NUMBER: "d"}.get(field.dataType, "c"),
    )
    for name in DATASETS
    for field in SCHEMAS[name]
    if field.name != "city"
]

TAXONOMY = Taxonomy(COARSE_CATEGORIES)
DATA_DICTIONARY = DataDictionary(
    (item, name, col_type) for item, _, name, _, col_type in VARIABLE_TYPE_ROWS
)

INCOME_HEADER = "REP_PERIOD,FUND_TYP,COD_BUDGET,COD_INCO,FAKT_AMT"

_LOOKUPS = dict(
    budget_categories=COARSE_CATEGORIES,
    budget_categories_l2=DETAILED_CATEGORIES,
    variable_types=VARIABLE_TYPE_ROWS,
)


def month(year_month: str) -> date:
    """Parse a string like '2024-03' into the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def make_ledger_row(
    city: str | None, period: str, code: int | None, amount: float | None, **overrides
) -> dict:
    """Build a total-fund row for either the income or the expense ledger."""
    keys = dict(
        city=city, rep_period=month(period), fund_typ="T", cod_budget=f"01{city}"
    )
    return keys | dict(cod_inco=code, cod_cons_ek=code, fakt_amt=amount) | overrides


def make_revision_row(
    number: int, day: str, *args, withdrawn: bool = False, **overrides
) -> dict:
    """Build a revision of a ledger row, passing the remaining arguments to ``make_ledger_row``."""
    metadata = dict(
        revision_id=number, received_at=datetime.fromisoformat(day), withdrawn=withdrawn
    )
    return metadata | make_ledger_row(*args, **overrides)


def export(
    number: int, day: str, *lines: str, header: str = INCOME_HEADER, **overrides
) -> dict:
    """Build a ``report_files`` row for an income CSV export."""
    defaults = dict(budget_item="INCOMES", sender="A", rep_period=month("2024-10"))
    metadata = dict(file_id=number, received_at=datetime.fromisoformat(day))
    return defaults | metadata | dict(body="\n".join([header, *lines])) | overrides


def make_indicator_row(
    city: str | None, period: str, income: float | None = None, **overrides
) -> dict:
    """Build a ``city_indicators`` row."""
    return dict(city=city, rep_period=month(period), income=income) | overrides


def split_by_ledger(*rows: dict) -> dict[str, list[dict]]:
    """Split rows into incomes and expenses, treating codes 100 to 200 as expenses."""
    expenses = [row for row in rows if 100 <= (row["cod_inco"] or 0) <= 200]
    return dict(incomes=[row for row in rows if row not in expenses], expenses=expenses)


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the table's declared schema; omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with the table's declared schema; omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_parquet_file(
    data_dir: str | Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write the rows as a new Parquet file in the table's directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables. Lookups default to those above; other tables default to empty."""
    for table_name in SCHEMAS:
        append_parquet_file(
            data_dir, table_name, tables.get(table_name, _LOOKUPS.get(table_name, []))
        )
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables from small pools of edge cases, so nulls, ties and duplicates are common."""
    generator = _EdgeCaseGenerator(seed)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(microseconds=n)
        for n in (-(10**13), -1, 0, 10**11)
    ]
    revisions = [
        generator.ledger_row(_INCOME_CODES)
        | dict(
            revision_id=revision_id,
            received_at=generator.choice(timestamps),
            withdrawn=generator.random() < 0.3,
        )
        | dict(
            rep_period=generator.choice(_PERIODS[-3:]), fund_typ=generator.choice("TTC")
        )
        | dict(cod_inco=generator.choice([TAX, CAPITAL, UNMAPPED_CODE]))
        for revision_id in range(300)
    ]
    files = [
        generator.export()
        | dict(file_id=file_id, received_at=generator.choice(timestamps))
        for file_id in range(150)
    ]
    tables = dict(
        incomes=[generator.ledger_row(_INCOME_CODES) for _ in range(1_500)],
        expenses=[generator.ledger_row(_EXPENSE_CODES) for _ in range(2_000)],
        financing_debts=[generator.financing_row() for _ in range(400)],
        credits=[generator.financing_row() for _ in range(200)],
        city_indicators=[generator.indicator_row() for _ in range(350)],
        income_revisions=revisions,
        report_files=files,
    )
    unknown_variables = [
        ("INCOMES", None, "EXTRA", None, "x"),
        ("RESERVES", "NA", "COD_RES", None, "i"),
    ]
    with_duplicates = {
        name: rows + generator.sample(rows, len(rows) // 10)
        for name, rows in tables.items()
    }
    return with_duplicates | dict(
        city_codes=[
            ("Velmarosk", "0100"),
            ("a", "0101"),
            ("Listed only", "0200"),
            ("0100", "77"),
        ],
        variable_types=VARIABLE_TYPE_ROWS + unknown_variables,
        city_residents=[
            (
                generator.choice(_CITIES),
                generator.randint(2021, 2024),
                generator.choice([None, 0, -1, 4, 4, 900]),
            )
            for _ in range(40)
        ],
        price_index=[
            (
                date(year, month_number, 1),
                generator.uniform(90, 150) if month_number < 7 else None,
            )
            for year in (2021, 2024)
            for month_number in range(1, 12)
        ],
    )


_CITIES = [
    None,
    "",
    "NA",
    "Velmarosk",
    "a",
    "B ",
    'C, "the"\nlesser',
    "～",
    "\U0001d400",
]
_BUDGETS = ["0100", "0101", "100", "0200", "2", "", "0301", "0302", "0303", "0303"]
_PERIODS = [date(y, m, 1) for y in range(2020, 2025) for m in (1, 2, 3, 6, 9, 11, 12)][
    :-2
]
_INCOME_CODES = [
    None,
    -4,
    0,
    1,
    7,
    10,
    11,
    14,
    21,
    30,
    31,
    35,
    42,
    50,
    51,
    TAX,
    CAPITAL,
    UNMAPPED_CODE,
]
_EXPENSE_CODES = [
    None,
    0,
    1,
    110,
    111,
    119,
    126,
    140,
    141,
    147,
    151,
    161,
    180,
    181,
    UNMAPPED_CODE,
]
_AMOUNTS = [
    0.0,
    0.01,
    -0.01,
    0.1,
    0.2,
    0.3,
    4.0,
    -4.0,
    500_000.0,
    2_500_000.0,
    9_876_543_210.99,
]
_NAMES = [
    None,
    "",
    "  ",
    "rent",
    " rent ",
    "RENT",
    "land  tax",
    "land tax",
    "плата за воду",
]
_PERIOD_TEXTS = ["09.2024", "01.2021", "12.2021", "03.2023", "10.2024"]
_BAD_PERIOD_TEXTS = [
    "13.2022",
    "00.2022",
    "9.2024",
    "09.2024 ",
    "2024-09",
    "09x2024",
    "",
]
_FIELDS = {
    "c": ["T", "T", "C", '"T"', "", "NA", '"NA"', " T", '"a ""b"", c"', '","'],
    "i": ["5", "-7", "007", '"105"', "", "NA", "9" * 18],
    "d": ["12", "12.50", "-0.25", '"3.10"', "", "NA", '""'],
}
_EXTRA_COLUMNS = [("UNKNOWN", "c"), ("FAKT_AMT", "d"), ("COD_FINA", "c"), ("", "c")]
_BAD_NUMBERS = ["9" * 19, "1.", ".5", "+1", "1e3", " 1", '"1,5"', "na"]
_BAD_FIELDS = [*_BAD_NUMBERS, 'a"b', '"open', '"a"b', "1,2"]


class _EdgeCaseGenerator(random.Random):
    def amount(self) -> float | None:
        return None if self.random() < 0.08 else self.choice(_AMOUNTS)

    def ledger_row(self, codes: Sequence[int | None]) -> dict:
        city_index = self.randrange(len(_CITIES))
        code = self.choice(codes)
        name = self.choice(_NAMES)
        # Each city skips different months, so some have no report for the base or selected period.
        periods = [period for i, period in enumerate(_PERIODS) if i % 8 != city_index]
        amount_columns = [
            field.name for field in SCHEMAS["expenses"] if field.name.endswith("_amt")
        ]
        return {column: self.amount() for column in amount_columns} | dict(
            city=_CITIES[city_index],
            cod_budget=_BUDGETS[
                city_index + (city_index % 3 > 0 and self.random() < 0.3)
            ],
            rep_period=self.choice(periods[-1:] * 4 + periods),
            fund_typ=self.choice(["T"] * 6 + ["C", "C", "S", "S", "t", "Т", None]),
            **dict(
                cod_inco=code, cod_cons_ek=code, name_inc=name, cod_cons_ek_name=name
            ),
            done_corr_year_pct=self.choice([None, 0.0, 100.0, 100.005, 50.0]),
        )

    def financing_row(self) -> dict:
        code = self.choice([None, 1, 2])
        period = self.choice(_PERIOD_TEXTS * 3 + _BAD_PERIOD_TEXTS + ["09.2024\n"])
        return self.ledger_row([code]) | dict(
            rep_period=period, cod_fina=code, cod_cred_kk=code
        )

    def indicator_row(self) -> tuple:
        values = [None, 0.0, 80.0, 80.0, 79.99, 89.8, 100.0, -40.0, 80_000.0]
        period = self.choice([*_PERIODS, date(2025, 2, 1)])
        return (self.choice(_CITIES), period, *self.choices(values, k=3))

    def export(self) -> dict:
        budget_item = self.choice([name.upper() for name in DATASETS])
        columns = [
            (variable.name, variable.col_type)
            for variable in DATA_DICTIONARY.of(budget_item)
        ]
        columns += self.sample(_EXTRA_COLUMNS, 1)
        columns = self.sample(columns, len(columns) - self.randrange(3))
        header = ",".join(self.choice([name, name, f'"{name}"']) for name, _ in columns)
        lines = [",".join(self.field(*column) for column in columns) for _ in range(8)]
        lines = self.sample([*lines, "", "", header, " "], self.randrange(9))
        prefix = self.choice(["", BYTE_ORDER_MARK])
        line_ending = self.choice(["\n", "\r\n"])
        body = prefix + line_ending.join([header, *lines])
        return dict(
            budget_item=self.choice([budget_item] * 20 + ["incomes"]),
            sender=self.choice(_CITIES),
            rep_period=self.choice(_PERIODS[-3:]),
            body=self.choice(
                [body] * 16 + [None, "", f"\n{body}", '<a href="x">\nbusy\n']
            ),
        )

    def field(self, name: str, col_type: str) -> str:
        if name == "REP_PERIOD":
            return self.choice(_PERIOD_TEXTS * 9 + _BAD_PERIOD_TEXTS)
        if name == "COD_BUDGET":
            return self.choice(_BUDGETS)
        return self.choice(_BAD_FIELDS if self.random() < 0.03 else _FIELDS[col_type])
