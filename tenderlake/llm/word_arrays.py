"""The words of many texts as NumPy arrays, for the work that operators do inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A table for `bytes.translate` that puts A to Z in lower case.
ASCII_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Text n consists of the words `vocabulary[ids[offsets[n]:offsets[n + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, folding: bytes | None = None) -> "Words":
        """Translate binary texts by `folding`, and split them at ASCII white space."""
        folded = [(text or b"").translate(folding) for text in texts.to_pylist()]
        spaced = pa.array(folded, pa.large_binary()).view(pa.large_string())
        pieces = pc.ascii_split_whitespace(spaced)
        encoded = pieces.values.view(pa.large_binary()).dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = pieces.offsets.to_numpy()
        blanks = np.flatnonzero(
            (pc.binary_length(encoded.dictionary).to_numpy() == 0)[ids]
        )
        offsets = offsets - blanks.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(ids, blanks), offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes, but for the last in each, add up to less than the limit."""
    starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def text_chunk_slices(texts: pa.Array, most_bytes: int) -> Iterator[slice]:
    """`portions` of whole texts, which bound the memory that their words take."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), most_bytes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )
