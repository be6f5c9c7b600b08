"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every
order. The mixture weights depend on the count of the token's context. To learn them, some training documents
are held out from the counts, and expectation-maximisation (EM) maximises their likelihood. The final model
then uses the counts of all training documents.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import null_to_empty
from stowline.llm.ngram_counts import (
    BLOCK_BYTES,
    FAN_OUT,
    TOKENS_PER_RANGE,
    Block,
    NgramCounts,
    Totals,
)

# A context's bucket encodes the highest order with an observed context, and the bit length of that context's count.
BUCKETS_PER_ORDER = 64

# Held-out tokens are counted by bucket and by their estimates, quantized to this many steps per doubling. This
# bounds the size of the EM input regardless of corpus size.
_STEPS_PER_DOUBLING = 8
_UNSEEN_SENTINEL = -(1 << 20)

_MAX_ITERATIONS = 500
_TOKENS_PER_CHUNK = 1 << 18


class InterpolatedModel:
    """An n-gram model that trains on the rows of `docs` where `trains` is true and scores all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. One in `deleted_one_in`
    training texts is held out, by text hash so that duplicates fall in the same split. `weights` maps each bucket
    with held-out tokens to its mixture weights: the uniform component first, then each order from 1.

    A null or empty text has only the end token, and texts are never truncated. Every row is counted and scored
    separately, even with a null or duplicate id. A null `trains` is treated as false. With no training rows
    every probability is 1, and empty input gives empty output. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        trains: Column,
        order: int = 3,
        deleted_one_in: int = 10,
        block_bytes: int = BLOCK_BYTES,
        tokens_per_range: int = TOKENS_PER_RANGE,
        fan_out: int = FAN_OUT,
    ):
        corpus = docs.select(
            F.col("doc_id").cast("long"),
            null_to_empty("text"),
            F.coalesce(trains, F.lit(False)),
        )
        is_held_out = F.col("trains") & (
            F.crc32(F.col("text").cast("binary")) % deleted_one_in == 0
        )
        corpus = corpus.toDF("doc_id", "text", "trains").withColumn(
            "is_deleted", is_held_out
        )
        self._counts = NgramCounts(
            corpus, order, block_bytes, tokens_per_range, fan_out
        )
        self.train_tokens = self._counts.totals.tokens
        self.distinct_tokens = self._counts.distinct_tokens
        self.weights = _learn_weights(self._counts)

    def scores(self) -> DataFrame:
        """Return each row's `doc_id`, `trains` flag, token count (`n_tokens`), in-vocabulary token count (`n_known`),
        and log10 probability under an add-one unigram model (`base_score`) and under this model (`score`).
        """
        totals = self._counts.totals
        vocab_size = self.distinct_tokens
        weights = build_weight_table(self.weights, self._counts.order)

        def score_block(block: Block, counts: list[np.ndarray]) -> pa.Table:
            probabilities = [
                np.einsum("ij,ji->i", weights[buckets], estimates)
                for buckets, estimates in _estimate_probabilities(
                    block, counts, totals, vocab_size
                )
            ]
            unigram_probabilities = (counts[0] + 1) / (totals.tokens + vocab_size + 1)
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "trains": block.trains,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(
                        counts[0] > 0, block.starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        np.log10(unigram_probabilities), block.starts
                    ),
                    "score": np.add.reduceat(
                        np.log10(np.concatenate(probabilities)), block.starts
                    ),
                }
            )

        return self._counts.map_blocks(
            score_block,
            "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double",
        )


def build_weight_table(
    learned: Mapping[int, Sequence[float]], order: int
) -> np.ndarray:
    """Return weights for all buckets, falling back to the nearest bucket of the same order, then to equal weights."""
    table = np.zeros(((order + 1) * BUCKETS_PER_ORDER, order + 1))
    for bucket, weights in enumerate(table):
        bucket_order = bucket // BUCKETS_PER_ORDER
        if candidates := sorted(
            other for other in learned if other // BUCKETS_PER_ORDER == bucket_order
        ):
            weights[: bucket_order + 1] = learned[
                min(candidates, key=lambda other: abs(other - bucket))
            ]
        else:
            weights[: bucket_order + 1] = 1 / (bucket_order + 1)
    return table


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` with EM, maximising the likelihood of its rows.

    `counts` holds each row's frequency. Every column gets a pseudocount of one so that no weight becomes zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        previous = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous).max() < 1e-7:
            break
    return weights


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], totals: Totals, vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the buckets and estimates (a uniform row, then one per order) for each chunk of a block's tokens."""
    # Every word is followed by another token, so an n-gram's count is also its count as a context.
    context_counts = [np.broadcast_to(float(totals.tokens), len(counts[0]))]
    context_counts += [
        block.shifted(lower_order, totals.documents) for lower_order in counts[:-1]
    ]
    for start in range(0, len(counts[0]), _TOKENS_PER_CHUNK):
        chunk = slice(start, start + _TOKENS_PER_CHUNK)
        buckets = np.zeros(len(counts[0][chunk]), np.int64)
        estimates = [np.full(len(buckets), 1 / (vocab_size + 1))]
        for order, (ngram, context) in enumerate(zip(counts, context_counts), 1):
            estimates.append(ngram[chunk] / np.maximum(context[chunk], 1))
            buckets = np.where(
                context[chunk] > 0,
                order * BUCKETS_PER_ORDER + np.frexp(context[chunk])[1],
                buckets,
            )
        yield buckets, np.array(estimates)


def _learn_weights(ngrams: NgramCounts) -> dict[int, list[float]]:
    totals = ngrams.retained_totals
    vocab_size = ngrams.distinct_tokens
    step_cols = [f"step_{order}" for order in range(ngrams.order + 1)]

    def count_events(block: Block, counts: list[np.ndarray]) -> pa.Table:
        events = []
        for buckets, estimates in _estimate_probabilities(
            block, counts, totals, vocab_size
        ):
            log_estimates = np.log2(
                estimates,
                out=np.full_like(estimates, _UNSEEN_SENTINEL),
                where=estimates > 0,
            )
            quantized = np.rint(log_estimates * _STEPS_PER_DOUBLING).astype(np.int32)
            events.append(pa.table([buckets, *quantized], ["bucket", *step_cols]))
        groups = pa.concat_tables(events).group_by(
            ["bucket", *step_cols], use_threads=False
        )
        return groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "tokens"}
        )

    def fit_bucket(events: pa.Table) -> pa.Table:
        bucket, events = events["bucket"][0].as_py(), events.sort_by(
            [(name, "ascending") for name in step_cols]
        )
        quantized = np.column_stack(
            [
                events[name].to_numpy()
                for name in step_cols[: bucket // BUCKETS_PER_ORDER + 1]
            ]
        )
        weights = fit_mixture_weights(
            np.exp2(quantized / _STEPS_PER_DOUBLING), events["tokens"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    schema = ", ".join(
        ["bucket long", *[f"{name} int" for name in step_cols], "tokens long"]
    )
    block_events = ngrams.map_deleted_blocks(count_events, schema)
    events = block_events.groupBy("bucket", *step_cols).agg(
        F.sum("tokens").alias("tokens")
    )
    return dict(
        events.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    )
