"""Tests for the interpolated n-gram model against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.llm import queries
from stowline.llm.language_model import (
    BUCKETS_PER_ORDER,
    InterpolatedModel,
    fit_mixture_weights,
    build_weight_table,
)
from stowline.llm.ngram_counts import FAN_OUT, fan_out_by_level
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.windows(text)
            for n in range(1, order + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.distinct = sum(len(ngram) == 1 for ngram in self.ngrams)

    def windows(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def event(self, ngram):
        bucket, estimates = 0, [1 / (self.distinct + 1)]
        for n in range(1, self.order + 1):
            if context_count := self.contexts[ngram[-n:-1]]:
                bucket = n * BUCKETS_PER_ORDER + context_count.bit_length()
                estimates.append(self.ngrams[ngram[-n:]] / context_count)
        return bucket, estimates

    def base(self, text):
        counts = [self.ngrams[ngram[-1:]] for ngram in self.windows(text)]
        score = sum(
            math.log10((count + 1) / (self.contexts[()] + self.distinct + 1))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), round(score, 5)

    def score(self, text, weights):
        events = map(self.event, self.windows(text))
        return sum(
            math.log10(sum(w * e for w, e in zip(weights[bucket], estimates)))
            for bucket, estimates in events
        )


@pytest.mark.parametrize(
    "order, fan_out", [(1, FAN_OUT), (2, FAN_OUT), (3, FAN_OUT), (3, 4), (2, 3)]
)
def test_scores_and_weights_match_reference_model(spark, order, fan_out):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[
            (i, generate_text(200, seed=i, vocabulary=300).title())
            for i in range(10, 150)
        ],
    ]
    docs_df = documents(spark, rows, clashing=True)
    partition_options = {
        "block_bytes": 9000,
        "tokens_per_range": 8000,
        "fan_out": fan_out,
    }
    model = InterpolatedModel(
        docs_df, F.expr("doc_id % 5 <> 0"), order, deleted_one_in=3, **partition_options
    )
    train_texts = [text for i, text in rows if i is not None and i % 5]
    reference = ReferenceNgramModel(train_texts, order)
    weights = build_weight_table(model.weights, order).tolist()
    expected = [
        (
            i,
            i is not None and i % 5 != 0,
            *reference.base(text),
            round(reference.score(text, weights), 5),
        )
        for i, text in rows
    ]
    actual_df = model.scores().withColumns(
        {name: F.round(name, 5) for name in ("base_score", "score")}
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected)
    assert (model.train_tokens, model.distinct_tokens) == (
        reference.contexts[()],
        reference.distinct,
    )

    held_out_texts = [
        text for text in train_texts if zlib.crc32((text or "").encode()) % 3 == 0
    ]
    retained_model = ReferenceNgramModel(
        [text for text in train_texts if text not in held_out_texts], order
    )
    events = defaultdict(list)
    retained_model.distinct = reference.distinct
    for bucket, estimates in (
        retained_model.event(ngram)
        for text in held_out_texts
        for ngram in retained_model.windows(text)
    ):
        events[bucket].append(estimates)
    assert model.weights.keys() == events.keys()
    for bucket, estimates in events.items():
        expected_weights = fit_mixture_weights(
            np.array(estimates), np.ones(len(estimates))
        )
        assert model.weights[bucket] == pytest.approx(expected_weights, abs=0.05)


@pytest.mark.parametrize(
    "ranges, fan_out, cuts",
    [
        (1, 2, [1]),
        (4096, 4096, [4096]),
        (4097, 4096, [65, 65]),
        (12, 3, [3, 3, 3]),
        (10**7, 4096, [3163, 3163]),
    ],
)
def test_adds_levels_to_stay_within_fan_out_limit(ranges, fan_out, cuts):
    assert fan_out_by_level(ranges, fan_out) == cuts


def test_expectation_maximisation_recovers_a_known_mixture():
    estimates = np.array([[0.8, 0.1], [0.1, 0.1], [0.1, 0.8]])
    assert fit_mixture_weights(
        estimates, 1e6 * estimates @ [0.3, 0.7]
    ) == pytest.approx([0.3, 0.7], abs=1e-3)


def test_word_order_affects_model_score_but_not_unigram_baseline(spark):
    rows = [(i, f"the cat sat on the mat number {i}") for i in range(100)]
    docs_df = documents(
        spark, [*rows, (100, "the cat sat on the mat"), (101, "mat the on sat cat the")]
    )
    scores_df = InterpolatedModel(docs_df, F.expr("doc_id < 100")).scores()
    fluent, scrambled = scores_df.filter("NOT trains").sort("doc_id").collect()
    assert (
        fluent.base_score == pytest.approx(scrambled.base_score)
        and fluent.score > scrambled.score + 5
    )


def test_without_training_rows_every_probability_is_one(spark):
    scores_df = InterpolatedModel(documents(spark, [(1, "a b")]), F.lit(False)).scores()
    assert scores_df.collect() == [(1, False, 3, 0, 0, 0)]


def test_query_outperforms_baseline_on_held_out_documents(spark, data_dirs):
    texts = dict(read_table_rows(data_dirs["medium"], "documents", "doc_id", "text"))
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    reference = ReferenceNgramModel(
        [text for i, text in texts.items() if i not in held_out_ids], order=1
    )
    rows = queries.language_model_scores(spark, data_dirs["medium"]).collect()
    actual = [
        (
            r.doc_id,
            r.held_out,
            r.train_tokens,
            r.n_tokens,
            r.n_known,
            round(r.base_score, 5),
        )
        for r in rows
    ]
    assert sorted(actual) == [
        (i, i in held_out_ids, reference.contexts[()], *reference.base(texts[i]))
        for i in sorted(texts)
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
