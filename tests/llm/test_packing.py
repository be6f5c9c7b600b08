"""Tests for harmonic bin packing: hand-computed size classes and lossless packing of each document's token IDs."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stowline.llm import packing, queries
from stowline.llm.tokenizing import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
)


def encode_texts(texts, vocabulary=queries.WORD_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def pack_lengths(lengths, capacity, classes):
    pieces = [packing.Piece(None, 0, length, length, b"") for length in lengths]
    return [
        [piece.length for piece in bin_pieces]
        for bin_pieces in packing.pack_harmonic_bins(pieces, capacity, classes)
    ]


def test_class_k_bin_holds_k_pieces_and_remaining_pieces_share_bins():
    lengths = [50, 33, 51, 26, 34, 30, 10, 25, 25, 25, 20, 40, 27]
    assert pack_lengths(lengths, 100, classes=4) == [
        [51],
        [50, 34],
        [33, 26, 30],
        [10, 25, 25, 25],
        [40, 27, 20],
    ]


@pytest.mark.parametrize(
    "tokens, max_padding, lengths",
    [
        (100, 0.03, [100]),
        (97, 0.03, [97]),
        (96, 0.03, [50, 33, 13]),
        (251, 0.03, [100, 100, 50, 1]),
        (96, 1, [96]),
    ],
)
def test_splits_document_only_when_capacity_or_max_padding_is_exceeded(
    tokens, max_padding, lengths
):
    assert list(packing.split_document(tokens, 100, 5, max_padding)) == list(
        zip(accumulate(lengths, initial=0), lengths)
    )


@pytest.mark.parametrize(
    "vocabulary, by_word",
    [(queries.WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_full_text_tokenization(spark, vocabulary, by_word):
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    texts += ["ΟΔΟΣ e ́ İ it 's x<|endoftext|>y <|startoftext|>", "a ` b`"]
    encoder = TextEncoder(spark, vocabulary_path(vocabulary), by_word)
    batches = pa.table({"text": texts}).to_batches(max_chunksize=4)
    assert [
        ids
        for _, batch_token_ids in encoder.encode(batches)
        for ids in batch_token_ids.to_pylist()
    ] == encode_texts(texts, vocabulary)


def test_packs_edge_case_rows_losslessly_with_coalesced_partitions(spark):
    encoder = TextEncoder(spark, vocabulary_path(queries.WORD_VOCABULARY), by_word=True)
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True).repartition(3)
    pieces = packing.pack(docs_df, encoder, end_id=2).coalesce(1).collect()
    assert_gapless(pieces, 4096)
    reassembled_ids = b"".join(
        piece.ids
        for piece in sorted(pieces, key=lambda piece: piece.start)
        if piece.doc_id == -5
    )
    actual = [(piece.doc_id, piece.ids) for piece in pieces if piece.doc_id != -5] + [
        (-5, reassembled_ids)
    ]
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    expected = [(i, [*ids, 2]) for i, ids in zip(doc_ids, encode_texts(texts))]
    assert to_sorted_tuples(
        (i, np.frombuffer(ids, "<u4").tolist()) for i, ids in actual
    ) == to_sorted_tuples(expected)


def test_assembled_sequences_contain_pieces_followed_by_padding(spark):
    encoder = TextEncoder(spark, vocabulary_path(queries.WORD_VOCABULARY), by_word=True)
    pieces_df = packing.pack(
        documents(spark, [(i, generate_text(i, seed=i)) for i in range(40)]),
        encoder,
        2,
        capacity=64,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble(pieces_df, pad_id=70_000, capacity=64).collect()
    }
    for piece in pieces_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [
            70_000
        ] * (64 - sum(row.lengths))


def test_query_packs_sample_corpus_with_under_2_percent_padding(spark, data_dirs):
    doc_ids, texts = zip(
        *read_table_rows(data_dirs["medium"], "documents", "doc_id", "text")
    )
    token_ids = {
        i: np.array([*ids, 2], "<u4") for i, ids in zip(doc_ids, encode_texts(texts))
    }
    pieces = queries.packed_pieces(spark, data_dirs["medium"]).collect()
    packed_counts = dict.fromkeys(token_ids, 0)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {i: len(ids) for i, ids in token_ids.items()}
    assert sum(packed_counts.values()) > 0.98 * 4096 * assert_gapless(pieces, 4096)
