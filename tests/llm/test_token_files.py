"""Tests for token file contents, ordering, Parquet layout and range reads."""

from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metricloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from metricloom.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from metricloom.llm.vocabularies import load_tokenizer, tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import session_settings

ROWS = [(k * 7 % 600, generate_text(k, 100)) for k in range(600)] + EDGE_CASE_ROWS
ROWS += [
    (700, generate_text(700, 30_000)),
    (701, "ΟΔΟΣ <|endoftext|>x ́ İ. " + "y" * 5000),
]
ROWS += [(702, "the marker \x01 itself")]


@pytest.fixture(
    scope="module", params=[(WORD_TOKENIZER, "dictionary"), (BYTE_TOKENIZER, "delta")]
)
def written(request, spark, tmp_path_factory):
    tokenizer_name, encoding = request.param
    path = str(tmp_path_factory.mktemp("tokens"))
    layout = TokenFileLayout(encoding, row_group_bytes=40_000, page_bytes=8_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, ROWS), path, tokenizer_path(tokenizer_name), 2, layout
        )
    stored_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    return path, tokenizer_name, encoding, stored_rows


def test_token_ids_match_tokenizer_and_are_contiguous_in_doc_id_order(written):
    _, tokenizer_name, _, stored_rows = written
    tokenizer = load_tokenizer(tokenizer_path(tokenizer_name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in ROWS
    ]
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        expected
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert all(row.n_tokens == len(row.ids) for row in stored_rows)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_files_have_configured_encoding_row_groups_and_page_indexes(written):
    path, _, encoding, _ = written
    footers = [
        pq.read_metadata(file) for file in Path(path, "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(k) for footer in footers for k in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    for row_group in row_groups:
        offset_column = row_group.column(2)
        ids_column = row_group.column(4)
        assert offset_column.has_column_index and ids_column.has_offset_index
        assert "DELTA_BINARY_PACKED" in offset_column.encodings
        assert ("RLE_DICTIONARY" in ids_column.encodings) == (encoding == "dictionary")


@pytest.mark.parametrize(
    ("start", "end"), [(0, 1), (20_000, 90_000), (10**9, 10**9 + 5)]
)
def test_read_token_range_returns_only_overlapping_documents(
    spark, written, start, end
):
    path, _, _, stored_rows = written
    expected = [
        row
        for row in stored_rows
        if row.start < end and row.start + row.n_tokens > start
    ]
    assert to_multiset(read_token_range(spark, path, start, end)) == to_multiset(
        expected
    )
