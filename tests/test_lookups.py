"""Tests for the category lookup and the data dictionary."""

import random

import pytest

from tests import made_up
from townledger.errors import InputError
from townledger.lookups import MAX_LOOKUP_ROWS
from townledger.lookups.dictionary import DataDictionary
from townledger.lookups.taxonomy import Taxonomy
from townledger.operators.ordering import create_local_df
from townledger.sources.csv_files import read_csv

MANY_LABELS = [("EXP", f"label {n % 90}", 0, n) for n in range(1, 400, 2)]


def get_expected_label(lookup, categ, code):
    if code is None or code <= 0:
        return None
    candidates = [
        (end, label)
        for ledger, label, _, end in lookup
        if ledger == categ and end >= code
    ]
    return min(candidates)[1] if candidates else None


@pytest.mark.parametrize(
    "lookup", [made_up.COARSE_CATEGORIES, made_up.DETAILED_CATEGORIES, MANY_LABELS, []]
)
def test_classify_uses_smallest_break_end_at_or_above_code(spark, lookup):
    taxonomy = Taxonomy(random.Random(0).sample(lookup, len(lookup)))
    codes = [None, -(2**63), *range(-10, 410), 2**63 - 1]
    rows = [(categ, code) for categ in ("INC", "EXP") for code in codes]
    classified_df = (
        create_local_df(spark, rows, "categ string, code long")
        .withColumn("category_id", taxonomy.classify())
        .select("code", *taxonomy.names())
    )
    expected = [
        (code, categ, get_expected_label(lookup, categ, code)) for categ, code in rows
    ]
    assert classified_df.collect() == expected


def test_duplicate_labels_form_one_category_ordered_by_first_occurrence():
    assert made_up.TAXONOMY.categories[:6] == [
        ("INC", "Tax revenues", 1),
        ("INC", "Non-tax revenues", 2),
        ("INC", "Capital revenues", 3),
        ("INC", "Incoming transfers", 4),
        ("INC", None, None),
        ("EXP", "Staff costs", 5),
    ]


def test_label_shared_by_both_ledgers_maps_to_two_categories():
    assert len(Taxonomy(made_up.DETAILED_CATEGORIES).ids_of(["Grants"])) == 2


def test_break_end_must_be_unique_per_ledger():
    Taxonomy([("INC", "a", 0, 10), ("EXP", "b", 0, 10)])
    with pytest.raises(InputError, match="break_end 10 twice in categ INC"):
        Taxonomy([("INC", "a", 0, 10), ("INC", "b", 5, 10)])


def test_rejects_oversized_lookup_table(spark):
    rows = [("INC", "a", 0, end) for end in range(MAX_LOOKUP_ROWS + 1)]
    with pytest.raises(InputError, match="too many for a lookup"):
        Taxonomy.from_table(made_up.make_df(spark, "budget_categories", rows))


def test_read_csv_with_dictionary_schema_preserves_leading_zeros_in_strings(
    spark, tmp_path
):
    path = tmp_path / "export.csv"
    path.write_text(f"{made_up.INCOME_HEADER}\n09.2024,T,0457,007,NA\n")
    df = read_csv(spark, str(path), made_up.DATA_DICTIONARY.schema("INCOMES"))
    assert df.collect() == [("09.2024", "T", "0457", 7, None)]
    assert [data_type for _, data_type in df.dtypes] == [
        *["string"] * 3,
        "bigint",
        "double",
    ]


def test_rejects_inconsistent_dictionary():
    dictionary = DataDictionary([("A", "X", "i"), ("B", "X", "d")])
    with pytest.raises(InputError, match="two different types"):
        dictionary.distinct_variables()
    with pytest.raises(InputError, match="exactly one integer column"):
        dictionary.code_column("B")
    with pytest.raises(InputError, match="unknown dataset"):
        dictionary.schema("C")
