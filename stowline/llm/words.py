"""Word splitting and caching, so that expensive work runs only once per distinct word in each task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stowline.llm.batches import list_lengths, build_list_array, lengths_to_offsets

# Each task clears its word cache on reaching this size, to bound memory usage.
MAX_CACHED_WORDS = 1_000_000


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return build_list_array(
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[lengths_to_offsets(list_lengths(parts))],
    )


class WordIndexer:
    """Assigns integer indices to words in order of first occurrence."""

    def __init__(self, limit: int = MAX_CACHED_WORDS):
        self._limit = limit
        self._known: list[pa.Array] = []

    def number(self, words: pa.ListArray) -> tuple[pa.ListArray, int, pa.Array]:
        """Encode words as indices and return (index lists, first new index, newly indexed words)."""
        if sum(map(len, self._known)) >= self._limit:
            self._known = []
        first_new_index = sum(map(len, self._known))
        encoded = words.flatten().dictionary_encode()
        batch_vocab = encoded.dictionary
        # Probe the small batch vocabulary with the much larger cache to keep the hash table small.
        positions = (
            pc.index_in(pa.chunked_array(self._known, batch_vocab.type), batch_vocab)
            .fill_null(-1)
            .to_numpy()
        )
        word_indices = np.full(len(batch_vocab), -1, np.int32)
        word_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_new = word_indices < 0
        word_indices[is_new] = first_new_index + np.arange(is_new.sum())
        self._known.append(batch_vocab.filter(is_new))
        index_lists = build_list_array(
            word_indices[encoded.indices.to_numpy()],
            lengths_to_offsets(list_lengths(words)),
        )
        return index_lists, first_new_index, self._known[-1]


class WordTokenCache:
    """Caches the token IDs of each word indexed by `WordIndexer`."""

    def __init__(self):
        self._ids = pa.array([], pa.list_(pa.int32()))

    def learn(self, first_new_index: int, token_ids: pa.ListArray) -> None:
        """Replace the cache entries from `first_new_index` onward with `token_ids`."""
        self._ids = pa.concat_arrays(
            [self._ids[:first_new_index], token_ids.cast(self._ids.type)]
        )

    def spell_out(self, index_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token IDs for each list of word indices."""
        token_ids = self._ids.take(index_lists.flatten())
        return build_list_array(
            token_ids.flatten(),
            lengths_to_offsets(list_lengths(token_ids))[
                lengths_to_offsets(list_lengths(index_lists))
            ],
        )
