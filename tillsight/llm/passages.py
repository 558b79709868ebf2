"""Compute digests of passages that can start and end at any word.

A window is a fixed number of consecutive words. Its anchor (minimizer) is the phrase within it that
has the lowest hash, so identical windows have the same anchor regardless of position. Adjacent
windows usually share an anchor and are then merged into one segment, which produces far fewer rows
than there are words.
"""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillsight.llm.batches import lengths_to_offsets, rebatch_by_text_size

_BATCH_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Whitespace lookup by code point. There are no whitespace code points beyond this table.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_DOCUMENT_COLUMNS = ["id", "content", "rank"]
_SCHEMA = (
    "id long, content long, rank double, start int, end int, anchor long, digest binary"
)


def extract_segments(texts: DataFrame, n_words: int) -> DataFrame:
    """Split texts into overlapping segments, with each ``n_words`` window in exactly one segment.

    ``texts`` must have id, content, rank, text, and the ``offset`` of the text in its document.
    """
    return _extract_anchored_spans(texts, n_words, phrase_words=n_words // 3 + 1)


def extract_windows(texts: DataFrame, n_words: int) -> DataFrame:
    """Return one row per ``n_words`` window. Takes the same input as ``extract_segments``."""
    return _extract_anchored_spans(texts, n_words, phrase_words=n_words).drop("anchor")


def normalize_text(text: str) -> str:
    """Apply Unicode NFKC normalization and case folding."""
    return unicodedata.normalize("NFKC", text).casefold()


def _extract_anchored_spans(
    texts: DataFrame, n_words: int, phrase_words: int
) -> DataFrame:
    def hash_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            row_ids, starts, ends, word_hashes = _tokenize(batch["text"].to_pylist())
            if len(word_hashes) < n_words:
                continue
            window_starts = np.flatnonzero(
                row_ids[: len(row_ids) - n_words + 1] == row_ids[n_words - 1 :]
            )
            phrase_hashes = _hash_phrases(word_hashes, phrase_words)
            anchor_offsets = sliding_window_view(
                phrase_hashes, n_words - phrase_words + 1
            ).argmin(axis=1)
            anchors = window_starts + anchor_offsets[window_starts]
            is_new = np.diff(anchors, prepend=-1) != 0
            first_word = window_starts[is_new]
            last_word = window_starts[np.roll(is_new, -1)] + n_words - 1

            data, item_size = word_hashes.tobytes(), word_hashes.itemsize
            slices = zip(
                (first_word * item_size).tolist(),
                ((last_word + 1) * item_size).tolist(),
            )
            digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in slices]
            offsets = batch["offset"].to_numpy()[row_ids[first_word]]
            fields = {
                "start": pa.array(starts[first_word] + offsets, pa.int32()),
                "end": pa.array(ends[last_word] + offsets, pa.int32()),
                "anchor": pa.array(phrase_hashes[anchors[is_new]].view(np.int64)),
                "digest": pa.array(digests, pa.binary()),
            }
            docs = batch.select(_DOCUMENT_COLUMNS).take(row_ids[first_word])
            yield pa.record_batch(
                [*docs.columns, *fields.values()], names=[*_DOCUMENT_COLUMNS, *fields]
            )

    return texts.mapInArrow(hash_spans, _SCHEMA)


def _tokenize(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset, end offset and hash of every word.

    The end offset includes any trailing whitespace on the same line.
    """
    joined = "\n".join([*texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_space = _IS_SPACE.take(code_points, mode="clip")
    is_start = ~is_space & np.roll(is_space, 1)
    boundaries = np.flatnonzero(is_start | (code_points == ord("\n")))
    start_indices = np.flatnonzero(is_start[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    row_ids = np.searchsorted(text_offsets, starts, side="right") - 1
    words = [word for text in texts for word in normalize_text(text).split()]
    if len(words) != len(starts):
        # A few characters normalize to a form containing a space, which must not split the word.
        words = [" ".join(normalize_text(word).split()) for word in joined.split()]
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, map(str.encode, words))), np.uint64
    )
    return row_ids, starts - text_offsets[row_ids], ends - text_offsets[row_ids], hashes


def _hash_phrases(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - length + 1, np.uint64)
    for offset in range(length):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
