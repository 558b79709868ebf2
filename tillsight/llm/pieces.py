"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible:
running BPE on their concatenation yields exactly those two pieces. Each prefix of a text therefore
has only one possible last piece: the one ending there that is compatible with the last piece before
it. An Aho-Corasick automaton finds the pieces ending at each position, a table stores the last
piece of every prefix, and the token ids are recovered by backtracking through that table. Runtime
is linear in the text length for any input.

The ``sentencepiece`` library is used only when loading the model file.
"""

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillsight.errors import MissingInputError
from tillsight.llm.batches import (
    BATCH_BYTES,
    slice_by_weight,
    build_list_array,
    lengths_to_offsets,
)
from tillsight.llm.documents import unnest_rows, clean_text, nest_rows

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_CHUNK_CACHE_SIZE = 1 << 18

# Synthetic texts that detect unsupported models: non-BPE, normalizing or without byte fallback.
_PROBE_TEXTS = (
    "  Unremarkable   tokenisations, counterintuitively 1234567 ",
    "ﬁ Ａ é\t\n\U0010fffd",
    "aaaaaaaaaaa thethethethe ninininin erererere -----------",
)

# Map the surrogates that ``surrogateescape`` produces for invalid bytes to U+FFFD, one per byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the whitespace marker replaced by plain spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]


def load_model(path: str | None = None) -> PieceModel:
    """Load a BPE model that has byte fallback, adds a leading space and does no normalization.

    Defaults to ``DEFAULT_MODEL`` in the directory set by the TOKENIZER_DIR environment variable.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=str(path))
    model = PieceModel({}, {}, [processor.unk_id()] * 256, [])
    for token_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(token_id):
            model.surfaces.append(bytes([int(piece[1:-1], 16)]))
            model.byte_ids[model.surfaces[-1][0]] = token_id
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            model.surfaces.append(processor.decode([token_id]).encode())
        else:
            model.surfaces.append(piece.encode())
            model.ids[piece], model.scores[piece] = token_id, processor.get_score(
                token_id
            )
    if Encoder(model).encode(pa.array(_PROBE_TEXTS)).to_pylist() != processor.encode(
        list(_PROBE_TEXTS)
    ):
        raise ValueError(
            f"{path} is no BPE model with byte fallback and without normalising"
        )
    return model


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without BOS or EOS tokens.

    Null and empty texts produce an empty array. Rows are encoded independently of their doc_id.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        return map(encoder.encode, _limit_batch_size(batches))

    return docs.withColumn("ids", encode_udf(clean_text()))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    Null arrays and null ids decode to an empty string. An out-of-vocabulary id fails the job.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(model).decode, batches)

    ids = coalesce(array_compact(col("ids").cast("array<int>")), F.array())
    return df.withColumn("decoded", decode_udf(ids))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one UDF to avoid sending the ids to the JVM and back."""

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for ids in map(encoder.encode, _limit_batch_size(batches)):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    nested = nest_rows(docs, round_trip_udf(clean_text()).alias("both"))
    return unnest_rows(nested, ids=col("both.ids"), decoded=col("both.decoded"))


class Encoder:
    """Encodes the batches of one task, with bounded LRU caches for chunks and piece pairs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in {*model.ids, *"".join(model.ids)}:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

        # Bytes that are never adjacent in any piece are safe to split, except within a character.
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.ids), np.uint8
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._separable[:, 0x80:0xC0] = False

        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_into)
        self._chunk_ids = lru_cache(_CHUNK_CACHE_SIZE)(self._ids_by_prefix_table)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text.

        Texts are split at boundaries no piece can span, and each distinct chunk is encoded once.
        """
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, _SPACE_MARK, " "), ""
        )
        prefixed = pc.if_else(pc.equal(texts, ""), "", prefixed)
        text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8, text_offsets[-1])

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()

        packed = list(
            map(self._chunk_ids, chunks.dictionary.to_numpy(zero_copy_only=False))
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        chunk_ids = build_list_array(
            np.frombuffer(b"".join(packed), np.int32), lengths
        ).take(chunks.indices)
        id_offsets = chunk_ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, chunk_ids.values)

    def _ids_by_prefix_table(self, chunk: str) -> bytes:
        is_compatible = self._compatible
        vocab = self._model.ids
        # An empty entry marks the start of the chunk or a character not found in any piece.
        last_piece = [""] * (len(chunk) + 1)
        for end, piece in self._automaton.iter(chunk):
            if not last_piece[end + 1] and is_compatible(
                last_piece[end + 1 - len(piece)], piece
            ):
                last_piece[end + 1] = piece

        ids, end = array("i"), len(chunk)
        while end:
            piece = last_piece[end] or chunk[end - 1]
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(
                    self._model.byte_ids[byte] for byte in reversed(piece.encode())
                )
            end -= len(piece)
        ids.reverse()
        return ids.tobytes()

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether running BPE on ``left + right`` yields exactly those pieces.

        Merges are applied highest score first, with ties going to the leftmost pair.
        """
        get_score = self._model.scores.get
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                get_score(first + second, -inf)
                for first, second in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -inf:
                break
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
        return parts == ([left, right] if left else [right])


class Decoder:
    """Decodes batches of token ids by concatenating the bytes of their pieces."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._word_openers = {
            token_id for piece, token_id in model.ids.items() if piece[0] == " "
        }

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids, stripping the leading space added during encoding."""
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return pa.array(
            [self._text(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        """Decode one sequence. Control tokens emit no text, but UTF-8 sequences cannot span them."""
        is_control = self._is_control[ids]
        runs = (
            self._surfaces.take(run)
            for run in np.split(ids, np.flatnonzero(is_control))
        )
        text = "".join(_decode_utf8(bytes(run.buffers()[2] or b"")) for run in runs)
        return (
            text[1:]
            if text and ids[is_control.argmin()] in self._word_openers
            else text
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _limit_batch_size(batches: Iterator[pa.Array]) -> Iterator[pa.StringArray]:
    for texts in batches:
        for start, end in slice_by_weight(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            yield texts[start:end].cast(pa.string())
