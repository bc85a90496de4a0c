"""Test containment search against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
)
from townledger.llm import decontamination
from townledger.llm.corpus import read_table
from townledger.operators.ordering import create_local_df

ITEMS_SCHEMA = "item_id long, text string"


def compute_reference_matches(
    texts: dict[int, str], items: dict[int, str], threshold: float
) -> list[tuple]:
    def get_shingles(content: str, width: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", content.lower())
        return set(zip(*(words[offset:] for offset in range(width))))

    widths = {
        n: max((w for w in range(6) if get_shingles(items[n], w)), default=0)
        for n in items
    }
    item_shingles = {
        n: get_shingles(items[n], width) for n, width in widths.items() if width
    }
    matches = []
    for doc_id, content in texts.items():
        doc_shingles = set().union(
            *(get_shingles(content, width) for width in set(widths.values()))
        )
        matches += [
            (doc_id, n, len(shingles & doc_shingles) / len(shingles))
            for n, shingles in item_shingles.items()
        ]
    return [match for match in matches if match[2] >= threshold]


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_finds_items_of_all_sizes_at_or_above_threshold(spark, as_if_large, threshold):
    rng = random.Random(0)
    sizes = [2, 4, 5, 6, 9, 14, 20, 21, 36, 37, 54, 300]
    items = [(size, text(generate_words(1_000 + size, size))) for size in sizes]
    rows = make_edge_case_rows()
    for doc_id in range(400):
        words = rng.choice(items + items[5:6] * 6)[1].split()
        prefix = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        rows.append(
            (
                doc_id,
                text(
                    generate_words(doc_id, doc_id), [" | ".join(prefix).upper(), "end"]
                ),
            )
        )
    items += [
        items[0],
        (500, None),
        (501, " ?! "),
        (None, "One"),
        (502, rows[8][1][-200:]),
    ]
    expected = compute_reference_matches(
        get_texts_by_id(rows), get_texts_by_id(items), threshold
    )
    assert len(expected) > 100 and any(match[2] == threshold for match in expected)
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    matches = decontamination.find_contained_items(
        documents(spark, rows), benchmark, threshold
    )
    assert_same_rows(matches, expected)


def test_containment_matches_brute_force_on_sample_data(spark, sample_dir):
    docs, items = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = compute_reference_matches(
        get_texts_by_id(docs.collect()), get_texts_by_id(items.collect()), 0.8
    )
    assert expected
    assert_same_rows(decontamination.find_contained_items(docs, items), expected)


def test_contaminated_rows_are_reported_and_dropped(spark):
    rows = [
        (1, "a b c d e f"),
        (1, "a b c d e f"),
        (2, "a b c d"),
        (3, None),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    items = create_local_df(
        spark, [(8, "b c d e f"), (7, "A, b, c, d, e.")], ITEMS_SCHEMA
    )
    assert_same_rows(
        decontamination.build_contamination_report(
            docs, decontamination.find_contained_items(docs, items)
        ),
        [(1, True, 2, 7, 1.0), (2, False, 0, None, 0.0), (3, False, 0, None, 0.0)],
    )
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert_same_rows(clean_docs, docs.where("doc_id > 1").collect())
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 4


def test_document_containing_entire_benchmark_matches_every_item(spark, as_if_large):
    items = [(n, text(generate_words(n, 30))) for n in range(4_000)]
    benchmark_text = "\n".join(item for _, item in items)
    docs = documents(spark, [(1, benchmark_text), (2, text(generate_words(9_000, 99)))])
    matches = decontamination.find_contained_items(
        docs, create_local_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(matches, [(1, n, 1.0) for n, _ in items])
