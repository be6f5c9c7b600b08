"""End-to-end pipeline tests and empty-corpus checks for every query. Insults and addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stowline.llm import queries
from stowline.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    write_corpus_folder,
)

LONG_TEXT = generate_text(3000, seed=5)
PLANTED_DOCS = [
    (20, "You are an idiot. " + LONG_TEXT),
    (21, LONG_TEXT),
    (22, LONG_TEXT.replace(" ", "\n")),
    (23, LONG_TEXT + " again"),
    (24, "Write to jo@mail.example today"),
]
EXPECTED_REMOVED_IDS = {
    "toxicity": [20],
    "exact_dedup": [2, 7, 8, None, 22],
    "simhash_near_dedup": [2, 3, 7, 8, None, 21, 22, 23],
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus_folder(tmp_path_factory.mktemp("corpus"))


def test_pipeline_filters_deduplicates_and_redacts(spark, tmp_path):
    rows = [
        dict(doc_id=i, text=text) for i, text in [*EDGE_CASE_DOCUMENTS, *PLANTED_DOCS]
    ]
    pieces = (
        corpus_pipeline.run(spark, write_corpus_folder(tmp_path, documents=rows))
        .filter("start = 0")
        .collect()
    )
    assert sorted((piece.doc_id for piece in pieces), key=str) == [
        -5,
        1,
        21,
        24,
        4,
        5,
        6,
        8,
        9,
        9,
        None,
    ]
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    redacted_token_ids = next(
        np.frombuffer(piece.ids, "<u4").tolist()
        for piece in pieces
        if piece.doc_id == 24
    )
    assert redacted_token_ids == [*tokenizer.encode("Write to <EMAIL> today").ids, 2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_drops_only_expected_rows(
    spark, empty_corpus, name, stage
):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, *PLANTED_DOCS], clashing=True)
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    result_df = stage(spark, docs_df, empty_corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    ids = [row.doc_id for row in rows] + EXPECTED_REMOVED_IDS.get(name, [])
    assert sorted(ids, key=str) == sorted(
        (i for i, _ in [*EDGE_CASE_DOCUMENTS, *PLANTED_DOCS]), key=str
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.byte_bpe_round_trip,
        queries.exact_copies,
        queries.packed_pieces,
        queries.similar_embeddings,
        queries.archived_pages,
        queries.language_model_scores,
        queries.personal_data,
        queries.toxicity_scores,
        queries.near_copies,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
