"""Helpers for building document keys and joining per-document results back to the input rows.

Operators work on narrow tables with one ``key`` per document. This minimises shuffling of text and
avoids name collisions between the caller's columns and internal ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    left,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillsight.functions import quote_identifiers
from tillsight.operators.skew import is_small

# Rows with a null id get a content-derived surrogate id in this range. Real ids must avoid it.
_SURROGATE_ID_RANGE = ((1 << 63) - (1 << 56), (1 << 63) - (1 << 55) - 1)


def clean_text(text_column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_column).cast("string")), lit(""))


def document_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build the ``key`` struct from a non-null ``id`` and a ``content`` hash."""
    content_hash = xxhash64(*(content_columns or ["text"]))
    surrogate_id = shiftrightunsigned(content_hash, 9) + _SURROGATE_ID_RANGE[0]
    row_id = coalesce(col(id_column).cast("long"), surrogate_id)
    return struct(row_id.alias("id"), content_hash.alias("content")).alias("key")


def fingerprint(value: Column) -> Column:
    """Return the first 128 bits of a text or binary value's SHA-256, for use as a join key."""
    return left(sha2(value, 256), lit(32))


def restore_original_id(id_column: str = "id") -> Column:
    """Return the original id, mapping surrogate ids back to null."""
    return when(~col(id_column).between(*_SURROGATE_ID_RANGE), col(id_column))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and the full, cleaned ``text`` of each row."""
    return docs.select(document_key(), clean_text().alias("text"))


def join_results(
    rows: DataFrame, results: DataFrame, key: Column | None = None, entries: str = "1"
) -> DataFrame:
    """Nest ``rows`` in the ``row`` struct and left join ``results`` on ``key``.

    ``results`` must have at most one row per ``key``. ``entries`` is a SQL expression that counts
    the narrow records in each result row. If its sum is small, ``results`` is broadcast.
    """
    if is_small(results.agg(expr(f"sum({entries})")).first()[0] or 0):
        results = broadcast(results)
    return nest_rows(rows, document_key() if key is None else key).join(
        results, "key", "left"
    )


def nest_rows(rows: DataFrame, *derived: Column) -> DataFrame:
    """Nest all columns in the ``row`` struct to avoid name collisions with ``derived`` columns."""
    return rows.select(struct(*quote_identifiers(rows.columns)).alias("row"), *derived)


def unnest_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name) for name in _get_row_fields(rows)
    }
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def _get_row_fields(rows: DataFrame) -> list[str]:
    return rows.schema["row"].dataType.fieldNames()
