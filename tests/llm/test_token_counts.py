"""Test the block-based EOS token scan against a sequential reference."""

import numpy as np
import pytest

from stowline.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

EOS_TOKEN_ID = 258


def reference_document_spans(file_name, token_ids):
    start, doc_index = 0, 0
    for position, token in enumerate(token_ids, 1):
        if token == EOS_TOKEN_ID or position == len(token_ids):
            yield file_name, doc_index, start, position - start, token == EOS_TOKEN_ID
            start, doc_index = position, doc_index + 1


def collect_token_counts(files_df, **options):
    return to_sorted_tuples(
        (row.path.rpartition("/")[2], *row[1:])
        for row in count_tokens(files_df, EOS_TOKEN_ID, **options).collect()
    )


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 1 << 22)]
)
def test_finds_documents_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    rng = np.random.default_rng(0)
    files = {
        "mixed.bin": [
            *rng.choice([EOS_TOKEN_ID, 1, 2, 3, 4, 5], 300).tolist(),
            EOS_TOKEN_ID,
        ],
        "empty documents.bin": [EOS_TOKEN_ID] * 15,
        "one long.bin": [9] * 200 + [EOS_TOKEN_ID],
        "cut_off.bin": [1, EOS_TOKEN_ID, 2, 3],
        "never_ended.bin": [5] * 14,
        # The EOS byte pattern spans the first two token IDs and must not match.
        "misaligned.bin": [0x0200, 0x0001, EOS_TOKEN_ID],
        "empty.bin": [],
    }
    for name, token_ids in files.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("odd")
    expected = to_sorted_tuples(
        row
        for name, token_ids in files.items()
        for row in reference_document_spans(name, token_ids)
    )
    assert (
        collect_token_counts(
            list_token_files(spark, str(tmp_path)),
            id_type=id_type,
            block_tokens=block_tokens,
        )
        == expected
    )


def test_ignores_duplicate_and_null_file_entries(spark, tmp_path):
    path = str(tmp_path / "a.bin")
    np.array([7, EOS_TOKEN_ID], "<u2").tofile(path)
    files_df = spark.createDataFrame(
        [(path, 4), (path, 4), (None, 4), (path, None)], "path string, length long"
    )
    assert collect_token_counts(with_conflicting_columns(files_df)) == [
        ("a.bin", 0, 0, 2, True)
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert collect_token_counts(list_token_files(spark, str(tmp_path))) == []


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="torn.bin doesn't hold whole ids"):
        collect_token_counts(list_token_files(spark, str(tmp_path)))
