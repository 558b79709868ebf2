"""Word shingle sets for documents, and the overlap bounds implied by a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tillsight.llm.batches import lengths_to_offsets, tokenize_texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in ``words`` and the minimum Jaccard similarity for linking two documents."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons on ties."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def fewest_shared(self, size_sql: str) -> str:
        """Return SQL for the minimum overlap between a set of ``size_sql`` shingles and any match."""
        numerator, denominator = self.ratio
        return f"((bigint({size_sql}) * {numerator} + {denominator - 1}) DIV {denominator})"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the count per text.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    tokens, lengths = tokenize_texts(texts)
    vocabulary = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    token_hashes = np.append(
        token_hashes[tokens.indices.to_numpy()], np.zeros(width, np.uint64)
    )

    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    offsets = lengths_to_offsets(shingle_counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        (lengths_to_offsets(lengths) - offsets)[:-1], shingle_counts
    )
    available_tokens = np.repeat(lengths, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes += token_hashes[starts + position] * (position < available_tokens)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return hashes[is_first_occurrence[:-1]], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )
