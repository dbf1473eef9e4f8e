"""64-bit hashes of the words and shingles of Arrow batches, for operators that compute inside tasks."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SLICE_BYTES = 1 << 19
_ROW_BYTES = 256


class HashedWords(NamedTuple):
    """The words of several texts, one after another. Those of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    bounds: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """A hash of each word's first ``length`` bytes, up to eight."""
        return combine_hashes(
            self.first_bytes & _LOW_BYTE_MASKS[length], np.uint64(length)
        )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with little ``text``, which bounds the arrays made from them. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = np.flatnonzero(
            np.diff(counts_to_offsets(sizes)[:-1] // _SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(texts: pa.Array, pattern: str) -> HashedWords:
    """The words of non-null texts by a pattern of :mod:`grainsight.llm.text`, with A-Z lower-cased."""
    lowered = pc.ascii_lower(texts).cast(pa.large_string())
    offsets = np.frombuffer(lowered.buffers()[1], np.int64, len(lowered) + 1)
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8, offsets[-1])
    # A space before each text keeps words apart, and eight at the end let every word be read as whole integers.
    data = np.insert(data, np.append(offsets[:-1], [len(data)] * 8), ord(" "))
    in_word = _word_byte_mask(pattern)[data]
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    chunks_per_word = (ends - starts + 7) // 8
    places = positions_within_groups(chunks_per_word)
    chunk_starts = np.repeat(starts, chunks_per_word) + 8 * places
    bytes_left = np.repeat(ends, chunks_per_word) - chunk_starts
    chunks = (
        np.ndarray(len(data) - 7, "<u8", data, strides=1)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    first_chunks = np.flatnonzero(places == 0)
    hashes = np.add.reduceat(
        combine_hashes(mix64(chunks), bytes_left.astype(np.uint64)), first_chunks
    )
    return HashedWords(
        hashes,
        chunks[first_chunks],
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def hash_shingles(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and their bounds. Fewer words, but not none, are one run."""
    lengths = np.diff(words.bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    firsts = np.repeat(words.bounds[:-1], counts) + positions_within_groups(counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    shingles = words.hashes[firsts]
    for shift in range(1, width):
        following = words.hashes.take(firsts + shift, mode="clip")
        shingles = np.where(
            firsts + shift < text_ends, combine_hashes(shingles, following), shingles
        )
    return shingles, counts_to_offsets(counts)


def combine_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences that are one element longer."""
    return mix64(hashes * _HASH_MULTIPLIER + following)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, its place in its group, from 0."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def _word_byte_mask(pattern: str) -> np.ndarray:
    """Which bytes belong to words. The patterns part words at ASCII characters only, so bytes can decide."""
    word = re.compile(pattern)
    return np.array([word.match(chr(byte)) is not None for byte in range(256)])
