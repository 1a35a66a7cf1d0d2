"""Convert texts to shingle sets (distinct word n-grams), represented as sorted 64-bit hashes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from areajoin.llm.batches import (
    lengths_to_offsets,
    release_memory,
    run_starts,
    text_slices,
)
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_CHUNK_BYTES = 4 * 2**20
# Tokenizing uses many times the text's size in memory, so each chunk is processed in smaller pieces.
_PIECE_BYTES = 2**19
# The odd number closest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def over_sets(
    chunk_fn: Callable[[np.ndarray, list[np.ndarray]], pa.Table], n: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a partition function that applies ``chunk_fn`` to each chunk's ids and shingle sets, then frees memory."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in starmap(chunk_fn, iter_shingle_chunks(batches, n)):
            yield from result.to_batches()
        release_memory()

    return process_partition


def iter_shingle_chunks(
    batches: Iterable[pa.RecordBatch], n: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield ``doc_id`` values and their shingle sets, a few megabytes of ``text`` at a time."""
    for batch in batches:
        for chunk in text_slices(batch["text"], _CHUNK_BYTES):
            texts = batch["text"][chunk]
            sets = [
                hashes
                for piece in text_slices(texts, _PIECE_BYTES)
                for hashes in shingle_sets(texts[piece], n)
            ]
            # Copy the ids: a view would keep the whole batch in memory, including the texts.
            yield batch["doc_id"][chunk].to_numpy().copy(), sets


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the distinct word n-gram hashes of each text.

    A text with fewer than ``n`` words produces one shingle, or none if it has no words. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """
    word_hashes, offsets = _hash_words(texts)
    ngram_hashes = _hash_ngrams(word_hashes, n)
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= n:
            sorted_hashes = np.sort(ngram_hashes[start : stop - n + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(_hash_ngrams(word_hashes[start:stop], max(stop - start, 1)))
    return sets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and each text's offset into them. Each distinct word is hashed once."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def _hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes ^= word_hashes[offset : offset + count]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
