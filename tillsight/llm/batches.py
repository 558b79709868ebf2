"""Array helpers for the steps that run inside tasks, on one Arrow batch at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some twenty times the size of the text they come from.
BATCH_BYTES = 4 << 20


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``. No text is cut."""
    for batch in batches:
        for start, end in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose weights exceed ``size`` by their last row at most."""
    slots = (np.cumsum(weights, dtype=np.int64) - weights) // size
    borders = [*np.flatnonzero(np.diff(slots, prepend=-1)).tolist(), len(weights)]
    return zip(borders, borders[1:])


def tokenize_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, and how many each text has.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    return flatten_word_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def flatten_word_lists(lists: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The non-empty strings of all lists in a row, and how many each list has."""
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    owners = np.repeat(
        np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()
    )
    lengths = np.bincount(owners[filled], minlength=len(lists))
    return words.filter(filled).dictionary_encode(), lengths


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
