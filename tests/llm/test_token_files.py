"""Tests that token files round-trip the tokenizer's exact ids, in order and with zero-copy reads."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, generate_words, text
from townledger.errors import InputError
from townledger.llm import token_files
from townledger.llm.subwords import Encoder, resolve_tokenizer_path
from townledger.llm.token_files import Layout, TokenFile
from townledger.operators.ordering import create_local_df

EOS_TOKEN_ID = 2
EDGE_CASE_FRAGMENTS = [*"   \n\n\t\raBst'.|é1世😀\xa0\x85\x1c ", "'ll", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_whole_text_encoding(name):
    path = str(Path(resolve_tokenizer_path()).with_name(name))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    ids, offsets = Encoder(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_rows_round_trip_in_order_across_sequences_batches_and_files(
    spark, out, as_if_large
):
    rows = make_edge_case_rows() + [
        (n, text(generate_words(n, n % 37))) for n in range(300, 0, -1)
    ]
    rows += [(400, text(generate_words(400, 250_000)))] * 3
    layout = Layout(sequence_length=16, batch_sequences=300, file_tokens=1_000)
    manifest_df = token_files.write_token_files(
        documents(spark, rows), out, EOS_TOKEN_ID, layout=layout
    )
    assert any("-00001-" in row.file for row in manifest_df.collect())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    start = 0
    expected = []
    for doc_id, content in sorted(
        (row[0], row[1] or "") for row in rows if row[0] is not None
    ):
        ids = [*tokenizer.encode(content, add_special_tokens=False).ids, EOS_TOKEN_ID]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_documents(spark, out).orderBy("start").collect() == expected


def test_custom_sort_order_keeps_duplicate_documents_separate(spark, out, as_if_large):
    rows = [
        (1, "a", 0.9),
        (3, "b c", 0.5),
        (2, None, 0.5),
        (1, "a", 0.1),
        (4, "d", None),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, position double")
    token_files.write_token_files(docs_df, out, EOS_TOKEN_ID, order=["position"])
    stored_df = token_files.read_documents(spark, out).select("doc_id", "start")
    assert stored_df.orderBy("start").collect() == [
        (4, 0),
        (1, 2),
        (2, 4),
        (3, 5),
        (1, 8),
    ]


def test_random_access_returns_sequence_and_mask_without_copying(spark, out):
    docs_df = documents(spark, [(1, "a b c d e f"), (2, None), (3, "g h")])
    layout = Layout(sequence_length=4, batch_sequences=2)
    [entry] = token_files.write_token_files(
        docs_df, out, EOS_TOKEN_ID, layout=layout
    ).collect()
    with TokenFile(f"{out}/{entry.file}") as file:
        allocated_bytes = pa.total_allocated_bytes()
        sequences = [file[index] for index in (2, 0, 1)]
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert len(file) == len(list(file)) == 3
        assert [(ids.to_pylist(), mask.true_count) for ids, mask in sequences] == [
            ([70, 289, EOS_TOKEN_ID, 0], 3),
            ([64, 275, 269, 288], 4),
            ([304, 277, EOS_TOKEN_ID, EOS_TOKEN_ID], 4),
        ]


def test_ignores_failed_attempt_file_and_rejects_completed_output_directory(spark, out):
    Path(out).mkdir()
    Path(out, "part-00000000-00000-lost.arrow").write_bytes(b"ARROW1 cut short")
    docs_df = documents(spark, [(1, "a")])
    token_files.write_token_files(docs_df, out, EOS_TOKEN_ID)
    assert token_files.read_documents(spark, out).drop("ids").collect() == [(1, 0, 2)]
    with pytest.raises(InputError, match="already holds"):
        token_files.write_token_files(docs_df, out, EOS_TOKEN_ID)
    with pytest.raises(InputError, match="does not fit"):
        token_files.write_token_files(docs_df, out, 70_000)
