"""Encode a corpus as blocks of token ids, with vocabulary counts from its training documents.

Texts are read once. Only each block's list of distinct words is shuffled for counting and id
assignment, so a word contributes one row per block regardless of its frequency.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tillsight.functions import alias_expressions
from tillsight.llm.batches import flatten_word_lists, rebatch_by_text_size
from tillsight.llm.documents import clean_text
from tillsight.llm.parcels import pack_columns, unpack
from tillsight.operators.ranking import with_rank
from tillsight.sources.scratch import Materializer, workspace

# Uppercase, so it cannot collide with any word in the lowercased text.
_END_TOKEN = "END"
_BLOCK_BYTES = 8 << 20


class Corpus(NamedTuple):
    """Documents encoded as token ids. Id 0 is out-of-vocabulary; other ids are frequency ranks.

    Each row of ``blocks`` holds binary-packed ``tokens`` and arrays with one entry per document:
    row (a unique row id), doc_id, is_training, n_tokens, n_known and base_score.
    """

    blocks: DataFrame
    n_words: int
    n_tokens: int
    seen_once: int
    seen_twice: int


def encode_corpus(
    docs: DataFrame, is_training: Column, materialize: Materializer
) -> Corpus:
    """Tokenize each text, append an end token, and encode it with the training vocabulary.

    base_score is a text's log10 probability under the training counts with add-one smoothing.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("is_training"),
        clean_text().alias("text"),
    )
    base_schema = "row array<long>, doc_id array<long>, is_training array<boolean>"
    base_schema = f"block long, {base_schema}, n_tokens array<long>, tokens binary"
    with workspace(docs.sparkSession) as materialize_temp:
        blocks = texts.mapInArrow(
            _tokenize_batches, f"{base_schema}, words array<string>, counts array<long>"
        )
        blocks = materialize_temp(blocks)

        counts = blocks.selectExpr("inline(arrays_zip(words, counts))").filter(
            "counts > 0"
        )
        counts = counts.groupBy(*alias_expressions(word="words")).agg(
            *alias_expressions(rarity="-sum(counts)")
        )
        vocabulary = with_rank(materialize_temp(counts), ["rarity", "word"])
        vocabulary = vocabulary.selectExpr("word", "rank AS id", "-rarity AS count")
        agg_exprs = (
            "count(*)",
            "nvl(sum(count), 0)",
            "count_if(count = 1)",
            "count_if(count = 2)",
        )
        n_words, n_tokens, *rare_word_counts = vocabulary.selectExpr(*agg_exprs).first()

        def encode_block(block: pa.Table, known_words: pa.Table) -> pa.Table:
            word_indices = unpack(block["tokens"][0].as_py())["word"]
            ids, counts = np.zeros((2, word_indices.max() + 1), np.int64)
            ids[known_words["place"].to_numpy()] = known_words["id"].to_numpy()
            counts[known_words["place"].to_numpy()] = known_words["count"].to_numpy()
            lengths = block["n_tokens"][0].values.to_numpy()

            def sum_per_document(word_values: np.ndarray) -> pa.Array:
                return pa.array(
                    [
                        np.add.reduceat(
                            word_values[word_indices], np.cumsum(lengths) - lengths
                        )
                    ]
                )

            log_probs = np.log10((counts + 1) / (n_tokens + n_words + 1))
            block = block.drop_columns("tokens").append_column(
                "tokens", [[pack_columns(word=ids[word_indices])]]
            )
            block = block.append_column("n_known", sum_per_document(np.sign(counts)))
            return block.append_column("base_score", sum_per_document(log_probs))

        known_words = blocks.selectExpr("block", "posexplode(words) AS (place, word)")
        known_words = materialize_temp(
            known_words.join(vocabulary.hint("shuffle_hash"), "word").drop("word")
        )
        cogrouped = (
            blocks.drop("words", "counts")
            .groupBy("block")
            .cogroup(known_words.groupBy("block"))
        )
        schema = f"{base_schema}, n_known array<long>, base_score array<double>"
        return Corpus(
            materialize(cogrouped.applyInArrow(encode_block, schema)),
            n_words,
            n_tokens,
            *rare_word_counts,
        )


def iter_bigrams(
    batches: Iterable[pa.RecordBatch], label_col: str
) -> Iterator[dict[str, np.ndarray]]:
    """Yield, per block, each ``word`` with its ``context`` and its document's ``label_col`` value.

    The context is the previous token, or an end token for the first word of a document.
    """
    for batch in batches:
        for tokens, lengths, labels in zip(
            batch["tokens"], batch["n_tokens"], batch[label_col]
        ):
            words = unpack(tokens.as_py())["word"]
            labels = np.repeat(labels.values.to_numpy(False), lengths.values.to_numpy())
            yield {"context": np.roll(words, 1), "word": words, label_col: labels}


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
        texts = pc.ascii_lower(batch["text"]).cast(pa.string())
        terminated_texts = pc.binary_join_element_wise(texts, _END_TOKEN, " ")
        words, lengths = flatten_word_lists(pc.ascii_split_whitespace(terminated_texts))
        word_indices = words.indices.to_numpy()
        training_indices = word_indices[
            np.repeat(batch["is_training"].to_numpy(False), lengths)
        ]
        yield pa.record_batch(
            {
                "block": batch["row"][:1],
                **{
                    name: _to_list_array(batch[name])
                    for name in ("row", "doc_id", "is_training")
                },
                "n_tokens": _to_list_array(lengths),
                "tokens": [pack_columns(word=word_indices)],
                "words": _to_list_array(words.dictionary),
                "counts": _to_list_array(
                    np.bincount(training_indices, minlength=len(words.dictionary))
                ),
            }
        )


def _to_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
