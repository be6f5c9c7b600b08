"""Score text for toxicity by matching its clauses against a weighted grammar of abusive language.

Training learns additional insult words and a weight for each pattern from labelled data. An untrained model
falls back to the grammar's built-in words and weights.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stowline.llm.abuse_grammar import (
    MILD_PATTERNS,
    PRIOR_WEIGHTS,
    Grammar,
    Lexicon,
    split_clauses,
)
from stowline.llm.batches import build_list_array, null_to_empty, chunk_texts
from stowline.llm.sampling import sample_by_hash
from stowline.operators.lookup import lookup_join
from stowline.scratch import coalesce_for_write, materialize

MAX_EXAMPLES = 30_000
MAX_LEXICON_ENTRIES = 20_000

# `bias` is the baseline log-odds of a text with no matches; `length` is the coefficient of the log word count.
_PRIORS = {"bias": -3.0, "length": 0.0} | PRIOR_WEIGHTS
_PRIOR_VARIANCE = 4.0

# A word is an insult if the log-likelihood ratio of "95% of its uses are in toxic texts" to chance is at least 10.
_INSULT_SHARE = 0.95
_MIN_EVIDENCE = 10.0
_STEM_LENGTHS = range(4, 9)
_MAX_INSULT_LENGTH = 40

_SKETCHED_SENTENCES = 15
_EXAMPLES_PER_FILE = 2000

_MATCH_TYPE = pa.struct(
    {"clause": pa.int64(), "patterns": pa.list_(pa.string()), "weight": pa.float64()}
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier defined by an insult lexicon and per-pattern weights."""

    lexicon: Lexicon = Lexicon()
    weights: Mapping[str, float] = field(default_factory=_PRIORS.copy)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the `score` from 0 to 1, the number of `words`, and the `matches` that explain the score.

        Null or empty text has no matches and a low score. Texts are never truncated. The score depends only on the
        text, so duplicates score the same regardless of other columns. Empty input produces empty output.
        """

        @F.arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
        def assess_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            grammar = Grammar(self.lexicon)
            for texts in batches:
                for chunk in chunk_texts(texts):
                    yield pa.array(
                        [
                            self._assessment(*result)
                            for result in grammar.match(texts[chunk])
                        ],
                        _ASSESSMENT_TYPE,
                    )

        return assess_toxicity(null_to_empty(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose `text` scores below `threshold`, unchanged."""
        return docs.where(self.assess("text")["score"] < threshold)

    def _assessment(
        self, word_count: int, clauses: list[tuple[int, list[str]]]
    ) -> tuple:
        matches = [
            (clause, patterns, sum(self.weights[name] for name in patterns))
            for clause, patterns in clauses
        ]
        log_odds = sum(
            self.weights[name] * value
            for name, value in zip(_PRIORS, _extract_features(word_count, clauses))
        )
        return float(_sigmoid(log_odds)), word_count, matches


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on up to `max_examples` documents, sampled by hash from `labels` (`doc_id`, `toxic` as 0 or 1).

    Labels with a null or no matching document are ignored, and an ID with conflicting labels is treated as toxic.
    One text is used per ID, and exact and near duplicates count as one example. Returns the untrained model if
    there are no examples or only one class. Other columns are ignored.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    sample = sample_by_hash(valid_labels, "doc_id", valid_labels.count(), max_examples)
    labelled = lookup_join(
        docs.select("doc_id", null_to_empty("text").alias("text")),
        sample,
        ["doc_id"],
        "inner",
        max_examples,
    )
    unique_docs = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = _deduplicate_examples(_stored(unique_docs, max_examples), max_examples)
    lexicon = _learn_lexicon(examples, max_examples)
    if lexicon is None:
        return ToxicityModel()
    return ToxicityModel(lexicon, _learn_weights(examples, lexicon))


def _stored(df: DataFrame, max_examples: int) -> DataFrame:
    """Materialize shuffled training data, basing the file count on `max_examples` rather than the corpus size."""
    return materialize(coalesce_for_write(df, max_examples, _EXAMPLES_PER_FILE))


def _deduplicate_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Keep an example only if it is the first in its class to contain at least half of its hash-sampled sentences.

    Without deduplication, every rare word in a heavily duplicated toxic text would look like an insult.
    """
    hashes = F.transform(
        F.split("text", r"[.,!?;\n]\s*"), lambda sentence: F.xxhash64(sentence)
    )
    sketch = F.slice(F.array_sort(F.array_distinct(hashes)), 1, _SKETCHED_SENTENCES)
    sketches = examples.select("doc_id", "toxic", sketch.alias("sketch"))
    owner = F.struct("doc_id", F.size("sketch").alias("size"))
    sentences = sketches.select(
        "toxic", owner.alias("owner"), F.explode_outer("sketch").alias("sentence")
    )
    first_occurrences = sentences.groupBy("toxic", "sentence").agg(
        F.min("owner").alias("owner")
    )
    retained_ids = (
        first_occurrences.groupBy("owner")
        .count()
        .where("2 * count >= owner.size")
        .select("owner.doc_id")
    )
    return lookup_join(
        examples,
        _stored(retained_ids, max_examples),
        ["doc_id"],
        "left_semi",
        max_examples,
    )


def _learn_lexicon(examples: DataFrame, max_examples: int) -> Lexicon | None:
    """Learn words, and stems of other words, overrepresented in toxic texts. Return None if either class is missing."""

    @F.arrow_udf("array<string>")
    def extract_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                words, clause_offsets, text_offsets = split_clauses(texts[chunk])
                yield build_list_array(
                    words.dictionary_decode(), clause_offsets[text_offsets]
                )

    doc_words = examples.select(
        "doc_id",
        "toxic",
        F.explode_outer(F.array_distinct(extract_words("text"))).alias("cue"),
    )
    aggs = map(
        F.expr,
        [
            "count_if(toxic) AS toxic",
            "count_if(NOT toxic) AS clean",
            "min(doc_id) AS first",
        ],
    )
    counts = _stored(
        doc_words.where(F.length("cue").between(1, _MAX_INSULT_LENGTH))
        .groupBy("cue")
        .agg(*aggs),
        max_examples,
    )
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return None
    base_rate = toxic_total / (toxic_total + clean_total)
    insult_rate = max(_INSULT_SHARE, (1 + base_rate) / 2)
    evidence = F.col("toxic") * math.log(insult_rate / base_rate) + F.col(
        "clean"
    ) * math.log((1 - insult_rate) / (1 - base_rate))

    def collect_top_terms(term_counts: DataFrame) -> list[str]:
        # Break ties by length, because the longest stem matches the fewest harmless words.
        ranked = term_counts.where(evidence >= _MIN_EVIDENCE).orderBy(
            evidence.desc(), F.length("cue").desc(), "cue"
        )
        return [row.cue for row in ranked.limit(MAX_LEXICON_ENTRIES).collect()]

    prefixes = [
        F.when(F.length("cue") > length, F.substring("cue", 1, length))
        for length in _STEM_LENGTHS
    ]
    stem_counts = (
        counts.where(evidence < _MIN_EVIDENCE)
        .withColumn("cue", F.explode(F.array_compact(F.array(*prefixes))))
        .groupBy("cue")
        .agg(
            *[F.sum(name).alias(name) for name in ("toxic", "clean")],
            F.expr("min(first) < max(first) AS recurs"),
        )
    )
    return Lexicon(
        tuple(collect_top_terms(counts)),
        _drop_overlapping_stems(collect_top_terms(stem_counts.where("recurs"))),
    )


def _drop_overlapping_stems(stems: list[str]) -> tuple[str, ...]:
    """Drop stems that are a prefix or extension of a higher-ranked selected stem. `stems` must be sorted best first."""
    selected, selected_prefixes = {}, set()
    for stem in stems:
        prefixes = {stem[:length] for length in _STEM_LENGTHS}
        if stem not in selected_prefixes and not prefixes & selected.keys():
            selected[stem] = None
            selected_prefixes |= prefixes
    return tuple(selected)


def _learn_weights(examples: DataFrame, lexicon: Lexicon) -> dict[str, float]:
    """Fit a logistic regression on pattern match counts. Patterns that match no example keep their prior weight."""

    @F.arrow_udf("array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(lexicon)
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield pa.array(
                    [
                        _extract_features(*result)
                        for result in grammar.match(texts[chunk])
                    ],
                    pa.list_(pa.float64()),
                )

    rows = sorted(examples.select(featurize("text"), "toxic").collect())
    features, labels = (np.array(column, float) for column in zip(*rows))
    # Centre the length feature; otherwise it would act as a second bias, and padding a text would mask its insults.
    mean_log_length = float(features[:, 1].mean())
    features[:, 1] -= mean_log_length
    weights = dict(
        zip(
            _PRIORS,
            _fit_logistic_regression(
                features, labels, np.array(list(_PRIORS.values()))
            ).tolist(),
        )
    )
    return weights | {"bias": weights["bias"] - weights["length"] * mean_log_length}


def _extract_features(
    word_count: int, clauses: list[tuple[int, list[str]]]
) -> list[float]:
    counts = Counter(name for _, patterns in clauses for name in patterns)
    pattern_features = [
        min(counts[name], 1) if name in MILD_PATTERNS else counts[name]
        for name in PRIOR_WEIGHTS
    ]
    return [1.0, math.log1p(word_count), *pattern_features]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimize the logistic loss with a Gaussian prior, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        sample_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return sample_losses.sum() + np.square(weights - prior).sum() / (
            2 * _PRIOR_VARIANCE
        )

    weights = prior
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (probabilities - labels) + (weights - prior) / _PRIOR_VARIANCE
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior)) / _PRIOR_VARIANCE
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _sigmoid(log_odds: float | np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
