"""Test exact deduplication against manually computed duplicate groups."""

from tests.compare import assert_same_rows
from tests.llm.corpora import get_texts_by_id, documents, make_edge_case_rows
from townledger.llm.exact_dedup import exact_duplicates


def test_distinguishes_texts_by_length_then_prefix_then_content(spark):
    rows = [
        (5, "ab cd"),
        (3, "a b\tc\nd"),
        (4, "a\rb\x0bc\x0cd"),
        (6, "abce"),
        (7, "xbcd"),
    ]
    rows += [(8, "abcde"), (9, "ABCD"), (10, "ab\xa0cd")]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in range(6, 11)]
    assert_same_rows(
        exact_duplicates(documents(spark, rows), prefix_chars=2),
        [(3, 3, 3, True), (4, 3, 3, False), (5, 3, 3, False), *singletons],
    )


def test_handles_edge_cases_and_skewed_duplicate_group(spark, as_if_large):
    duplicates = [(doc_id, "same" + " " * (doc_id == 77)) for doc_id in range(600)]
    groups = dict.fromkeys(range(600), (77, 600)) | dict.fromkeys(
        [900, 901, 902], (902, 3)
    )
    groups |= dict.fromkeys([905, 906], (905, 2))
    expected = [
        (doc_id, *groups.get(doc_id, (doc_id, 1)))
        for doc_id in get_texts_by_id(make_edge_case_rows() + duplicates)
    ]
    result = exact_duplicates(documents(spark, make_edge_case_rows() + duplicates))
    assert_same_rows(result, [(*row, row[0] == row[1]) for row in expected])
