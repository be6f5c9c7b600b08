"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from stowline.llm import bpe, queries
from stowline.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
)
from tests.support import settings

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(vocabulary_path(queries.BYTE_RANKS))


def encode_with_tiktoken(rows, ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [(doc_id, encoding.encode_ordinary(text or "")) for doc_id, text in rows]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(0)
    code_points = [
        point
        for point in range(0x3400)
        if chr(point).isprintable() or chr(point).isspace() or point < 256
    ]
    adversarial_texts = [
        "I'm sure they'll say it's   fine\n\n\n  ok <|endoftext|> 12345 ",
        "".join(
            chr(rng.choice(code_points)) + rng.choice(["", "", " ", "'s"])
            for _ in range(5000)
        ),
        "".join(
            f"a{chr(point)}'s 1"
            for point in [0x558, 0x88F, 0x11DE0, *range(0x10000, 0x40000, 97)]
        ),
        *["".join(rng.choices("etaoinshré", k=length)) for length in (200, 230, 3000)],
        *[
            character * length
            for character in "a ="
            for length in (254, 255, 256, 20_000)
        ],
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(adversarial_texts, 100)]
    encoded_df = bpe.encode(documents(spark, rows, clashing=True), ranks)
    result = encoded_df.withColumn("decoded", bpe.decode("ids", ranks)).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(
        encode_with_tiktoken(rows, ranks)
    )
    assert sorted(bytes(row.decoded) for row in result) == sorted(
        (text or "").encode() for _, text in rows
    )


def test_merges_follow_rank_order_when_a_merge_enables_a_higher_priority_one(spark):
    rng = random.Random(1)
    tokens = list(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))): None for _ in range(90)}
    )
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 300)
    }
    rows = [
        (i, "".join(rng.choices("abc", k=rng.choice([2, 3, 5, 9, 40, 300]))))
        for i in range(300)
    ]
    assert to_sorted_tuples(
        bpe.encode(documents(spark, rows), ranks)
    ) == to_sorted_tuples(encode_with_tiktoken(rows, ranks))


def test_word_cache_eviction_between_batches_does_not_change_results(spark):
    ranks = SINGLE_BYTE_RANKS | {b"ka": 256, b"lo": 257, b"kalo": 258, b" ka": 259}
    rows = [(i, generate_text(30 * (i % 4), seed=i)) for i in range(60)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = to_sorted_tuples(
            bpe.encode(documents(spark, rows).coalesce(1), ranks, remembered_words=200)
        )
    assert result == to_sorted_tuples(encode_with_tiktoken(rows, ranks))


def test_unknown_and_null_ids_decode_to_the_replacement_character(spark):
    ids_df = spark.createDataFrame(
        [([104, 999, None, -1, 105],), (None,), ([],)], "ids array<int>"
    )
    decoded_df = ids_df.select(bpe.decode("ids", SINGLE_BYTE_RANKS).cast("string"))
    assert [row[0] for row in decoded_df.collect()] == ["h���i", None, ""]


def test_rejects_ranks_with_missing_single_bytes(spark):
    with pytest.raises(ValueError, match="single bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_encode_plan_has_no_shuffle_and_inlines_ranks_as_a_literal(spark):
    docs_df = spark.range(3).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    plan = (
        bpe.encode(docs_df, SINGLE_BYTE_RANKS)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and "from_json" not in plan and "aggregate(" in plan


def test_query_returns_expected_digests_for_sample_corpus(spark, data_dirs, ranks):
    rows = read_table_rows(data_dirs["small"], "documents", "doc_id", "text")
    expected = [
        (
            i,
            len(ids),
            *[
                hashlib.sha256(content.encode()).hexdigest()
                for content in (",".join(map(str, ids)), text)
            ],
        )
        for (i, ids), (_, text) in zip(encode_with_tiktoken(rows, ranks), rows)
    ]
    assert to_sorted_tuples(
        queries.byte_bpe_round_trip(spark, data_dirs["small"])
    ) == to_sorted_tuples(expected)
