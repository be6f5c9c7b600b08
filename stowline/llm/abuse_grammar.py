"""Match abusive clauses with a composition of five finite-state transducers over word classes.

Negation and reported speech run first and neutralize the abusive words in their scope. The threat and
insult transducers tag the remaining ones, and the last transducer detects whether they target a person.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowline.llm.batches import list_lengths, lengths_to_offsets
from stowline.llm.transducers import Arc, Transducer, compose, path_weights, tabulate
from stowline.llm.words import split_words

# Word classes, plus ABUSE, which is only emitted by transducers.
PLAIN, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, SPEAKER, CONTRAST, ABUSE = (
    _SYMBOLS
) = range(10)

# Built-in English words for each class. Additional insults, in any language, are learned from labels.
WORDS = {
    INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag stupid",
    VIOLENCE: "beat burn choke hurt kill murder punch shoot stab strangle torture",
    INTENT: "going gonna i'll shall should wanna want we'll will",
    TARGET: "he he's her him she she's them they they're u you you're your yourself",
    NEGATION: "ain't aren't can't didn't doesn't don't isn't never not wasn't weren't won't wouldn't",
    REPORT: "alleged called claimed claims quoted reported said says shouted told tweeted wrote yelled",
    SPEAKER: "i i've we we've",
    CONTRAST: "but however yet",
}

# Each pattern's prior contribution to the log-odds that a text is toxic, before fitting on labels.
PRIOR_WEIGHTS = {
    "insult": 4.0,
    "further_insult": 2.0,
    "threat": 1.0,
    "aimed_insult": 2.0,
    "aimed_threat": 6.0,
    "negated": 0.5,
    "reported": 1.0,
}

# Patterns common in manuals and news reports. Counted once per text to avoid false positives on long texts.
MILD_PATTERNS = frozenset({"threat", "negated", "reported"})

# Window sizes in words: the scope of a negation, intent or target, and the maximum speaker-to-verb distance.
_SCOPE_WINDOW = 4
_SPEAKER_WINDOW = 2

_CLAUSE_END = r"[.!?;\n\r。！？]+"
_NON_WORD_PATTERN = r"[^\pL\pM\pN' ]+"


class Lexicon(NamedTuple):
    """Additional insults: `words` match exactly, and `stems` match as a prefix of any longer word."""

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()


def _negation_transition(reach: int, symbol: int) -> Arc:
    if reach and symbol in (INSULT, VIOLENCE):
        return Arc(reach, PLAIN, ("negated",))
    return Arc(
        {NEGATION: _SCOPE_WINDOW - 1, CONTRAST: 0, TARGET: 0}.get(
            symbol, max(reach - 1, 0)
        ),
        symbol,
    )


def _reported_speech_transition(state: tuple[bool, int], symbol: int) -> Arc:
    """Neutralize abuse in reported speech. First-person speech such as "I told you" does not count as reported."""
    is_reported, speaker_reach = state
    if is_reported and symbol in (INSULT, VIOLENCE):
        return Arc((True, 0), PLAIN, ("reported",))
    is_reported = {REPORT: is_reported or not speaker_reach, CONTRAST: False}.get(
        symbol, is_reported
    )
    speaker_reach = {SPEAKER: _SPEAKER_WINDOW, TARGET: 0}.get(
        symbol, max(speaker_reach - 1, 0)
    )
    return Arc((is_reported, speaker_reach), symbol)


def _threat_transition(reach: int, symbol: int) -> Arc:
    if symbol == VIOLENCE:
        return Arc(0, VIOLENCE, ("threat",)) if reach else Arc(0, PLAIN)
    return Arc(_SCOPE_WINDOW if symbol == INTENT else max(reach - 1, 0), symbol)


def _insult_transition(has_insult: bool, symbol: int) -> Arc:
    if symbol == INSULT:
        return Arc(True, ABUSE, ("further_insult" if has_insult else "insult",))
    return Arc(has_insult, symbol)


def _target_transition(state: tuple[int, int], symbol: int) -> Arc:
    previous, reach = state
    patterns = {
        (TARGET, ABUSE): "aimed_insult",
        (ABUSE, TARGET): "aimed_insult",
        (VIOLENCE, TARGET): "aimed_threat",
    }
    if (previous, symbol) in patterns:
        return Arc((PLAIN, 0), symbol, (patterns[previous, symbol],))
    if symbol in (TARGET, ABUSE, VIOLENCE):
        return Arc((symbol, _SCOPE_WINDOW), symbol)
    return Arc((previous, reach - 1) if reach > 1 else (PLAIN, 0), symbol)


_CASCADE = (
    Transducer(0, _negation_transition),
    Transducer((False, 0), _reported_speech_transition),
    Transducer(0, _threat_transition),
    Transducer(False, _insult_transition),
    Transducer((PLAIN, 0), _target_transition),
)


class Grammar:
    """The composed transducer and the lexicon that maps words to its input symbols."""

    def __init__(self, lexicon: Lexicon):
        self._table = tabulate(reduce(compose, _CASCADE), len(_SYMBOLS))
        classes = dict.fromkeys(lexicon.words, INSULT)
        classes |= {
            word: symbol for symbol, words in WORDS.items() for word in words.split()
        }
        self._words = pa.array(classes)
        self._classes = np.array([*classes.values(), PLAIN], np.int8)
        self._stems = pa.array(lexicon.stems, pa.string())
        self._stem_lengths = set(map(len, lexicon.stems))

    def match(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[int, list[str]]]]]:
        """Return each text's word count, along with the index and patterns of each matching clause."""
        words, clause_offsets, text_offsets = split_clauses(texts)
        symbols = self._classify(words.dictionary)[words.indices.to_numpy()]
        # A path has no weight until it reads one of these symbols, so clauses without them can be skipped.
        triggers = np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE))
        candidates = np.unique(
            np.searchsorted(clause_offsets, triggers, side="right") - 1
        )
        matches = [[] for _ in range(len(texts))]
        for clause_index, text_index in zip(
            candidates, np.searchsorted(text_offsets, candidates, side="right") - 1
        ):
            path = symbols[
                clause_offsets[clause_index] : clause_offsets[clause_index + 1]
            ].tolist()
            if patterns := path_weights(self._table, path):
                matches[text_index].append(
                    (int(clause_index - text_offsets[text_index]), patterns)
                )
        return zip(np.diff(clause_offsets[text_offsets]).tolist(), matches)

    def _classify(self, words: pa.Array) -> np.ndarray:
        symbols = self._classes[
            pc.index_in(words, self._words).fill_null(-1).to_numpy()
        ]
        for length in self._stem_lengths:
            has_stem = pc.is_in(
                pc.utf8_slice_codeunits(words, 0, length), self._stems
            ).to_numpy(zero_copy_only=False)
            symbols[
                has_stem
                & (pc.utf8_length(words).to_numpy() > length)
                & (symbols == PLAIN)
            ] = INSULT
        return symbols


def split_clauses(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the lowercased words, the clause offsets into the words, and the text offsets into the clauses."""
    clauses = pc.split_pattern_regex(
        pc.replace_substring(pc.utf8_lower(texts), "’", "'"), _CLAUSE_END
    )
    words = split_words(
        pc.replace_substring_regex(clauses.flatten(), _NON_WORD_PATTERN, " ")
    )
    encoded = words.flatten().dictionary_encode()
    unquoted = pa.DictionaryArray.from_arrays(
        encoded.indices, pc.ascii_trim(encoded.dictionary, "'")
    )
    return (
        unquoted,
        lengths_to_offsets(list_lengths(words)),
        lengths_to_offsets(list_lengths(clauses)),
    )
