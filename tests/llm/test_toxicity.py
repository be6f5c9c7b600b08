"""Test the abuse grammar on hand-written cases and the trained model on held-out labels. Abusive text is synthetic."""

import pyarrow as pa
import pytest

from stowline.llm import queries, toxicity
from stowline.llm.abuse_grammar import Grammar, Lexicon
from stowline.llm.transducers import Arc, Transducer, compose, path_weights, tabulate
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

GRAMMAR = Grammar(Lexicon(words=("grobnik",), stems=("snarf",)))


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.assess("text").score
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_compose_feeds_first_transducer_output_to_second():
    parity = Transducer(
        0, lambda is_odd, bit: Arc(is_odd ^ bit, is_odd ^ bit, ("one",) * bit)
    )
    rising_edge = Transducer(
        0, lambda prev_bit, bit: Arc(bit, bit, ("rise",) * (bit > prev_bit))
    )
    table = tabulate(compose(parity, rising_edge), symbols=2)
    assert len(table) == 2
    assert path_weights(table, [1, 0, 1, 0, 1]) == ["one", "rise", "one", "one", "rise"]


@pytest.mark.parametrize(
    "text, matches",
    [
        ("What an IDIOT!", [(0, ["insult"])]),
        (
            "Fine. You’re a 'moron', stupid",
            [(1, ["insult", "aimed_insult", "further_insult"])],
        ),
        ("Thank you.\nIdiot", [(1, ["insult"])]),
        ("You are not an idiot", [(0, ["negated"])]),
        ("Not stupid but a moron", [(0, ["negated", "insult"])]),
        ("The witness said you are an idiot", [(0, ["reported"])]),
        ("I already said you are an idiot", [(0, ["insult", "aimed_insult"])]),
        ("I hear they said we said idiot", [(0, ["reported"])]),
        ("I will hurt you", [(0, ["threat", "aimed_threat"])]),
        ("I will never hurt you", [(0, ["negated"])]),
        ("This will kill the process", [(0, ["threat"])]),
        ("Does it hurt you? The idiotype of a snarf", []),
        ("grobnik; snarfling", [(0, ["insult"]), (1, ["insult"])]),
    ],
)
def test_clauses_match_expected_patterns(text, matches):
    assert [actual for _, actual in GRAMMAR.match(pa.array(["", text, "..."]))] == [
        [],
        matches,
        [],
    ]


def test_model_uses_clause_context_without_positive_labels(spark):
    model = toxicity.fit(
        documents(spark, EDGE_CASE_DOCUMENTS),
        make_labels_df(spark, [(4, 0), (5, None), (None, 1), (77, 1)]),
    )
    toxic_texts = ["You idiot", "I'll kill you"]
    clean_texts = [
        "You aren't an idiot",
        "She wrote that he is an idiot",
        "Kill the job",
    ]
    assert [
        score >= 0.5 for score in scores(spark, model, toxic_texts + clean_texts)
    ] == [True, True, False, False, False]


def test_repeated_low_scoring_clauses_stay_below_threshold(spark):
    manual = "This will kill the process. " * 50
    report = "A witness said he was an idiot. That is not stupid. " * 50
    actual = scores(
        spark,
        toxicity.ToxicityModel(),
        [manual, report, manual + report, manual + "I will hurt you"],
    )
    assert [score >= 0.5 for score in actual] == [False, False, False, True]


def test_fit_learns_longest_common_stem_of_insults(spark):
    rows = [
        (i, generate_text(40, seed=i) + (f" grobnik{i % 10}{i}" if i % 7 == 0 else ""))
        for i in range(100, 400)
    ]
    model = toxicity.fit(
        documents(spark, rows),
        make_labels_df(spark, [(i, int("grobnik" in text)) for i, text in rows]),
    )
    assert model.lexicon == Lexicon((), ("grobnik",))
    toxic_score, clean_score = scores(spark, model, ["Kalo grobniks.", "Kalo grobian."])
    assert toxic_score >= 0.5 > clean_score


def test_fit_learns_insults_without_overfitting_to_near_duplicates(spark, either_size):
    rows = [
        (
            i,
            generate_text(40, seed=i)
            + (" grobnik " if i % 8 == 0 else " ")
            + generate_text(40, seed=-i),
        )
        for i in range(100, 400)
    ]
    duplicates = [
        (i, f"Harmless grobnik. {generate_text(80, seed=0)}. Copy {i}")
        for i in range(400, 500)
    ]
    labels_df = make_labels_df(
        spark,
        [(i, int("grobnik" in text)) for i, text in rows + duplicates] * 2
        + [(i, 0) for i in range(10)],
    )
    docs_df = documents(
        spark, [*rows, *duplicates, *EDGE_CASE_DOCUMENTS], clashing=True
    )
    model = toxicity.fit(docs_df, with_conflicting_columns(labels_df))
    assert model.lexicon == Lexicon(("grobnik",), ())
    toxic_score, clean_score, null_text_score = scores(
        spark, model, ["Kalo GROBNIK.", "Harmless.", None]
    )
    assert toxic_score >= 0.5 > max(clean_score, null_text_score)
    clean_rows = [
        row for row in [*rows, *EDGE_CASE_DOCUMENTS] if "grobnik" not in (row[1] or "")
    ]
    assert to_sorted_tuples(model.drop_toxic(docs_df)) == to_sorted_tuples(
        documents(spark, clean_rows, clashing=True)
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    assert (
        scores(
            spark,
            toxicity.ToxicityModel(),
            [generate_text(400_000, seed=0) + ". You idiot."],
        )[0]
        > 0.5
    )


@pytest.mark.parametrize("size, least_f1", [("medium", 0.75), ("large", 0.95)])
def test_query_meets_minimum_f1_on_held_out_labels(spark, data_dirs, size, least_f1):
    labels = dict(read_table_rows(data_dirs[size], "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dirs[size]).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1
