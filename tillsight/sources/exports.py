"""Read Latin-1 point-of-sale CSV exports and parse their records into typed invoice lines.

Exports are either a directory of ``*.csv`` files or an archive table with one row per file. Both
produce records with the columns ``file_id``, ``file_name`` and ``record``.
"""

import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    explode,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillsight.errors import MissingInputError, UnreadableInputError
from tillsight.functions.literals import array_literal
from tillsight.operators.skew import join_by_key
from tillsight.sources.files import (
    glob_exists,
    exists,
    join_path,
    compute_listing_digest,
    glob_paths,
)
from tillsight.sources.schemas import EXPORT_HEADER, LINE_COLUMNS, LINE_TYPES
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import (
    EXPORT_ARCHIVE,
    create_constant_table,
    read_export_archive,
    table_path,
)

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"
FILE_PATTERN = "*.[cC][sS][vV]"

# Match a field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'

# Required formats of typed fields, in validation order. The capture group extracts the value.
_VALUE_PATTERNS = {
    "quantity": r"([+-]?\d+)",
    "invoice_ts": r"((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)",
    "price": r"(-?\d{1,9}(?:\.\d{1,3})?)",
    "customer_id": r"([+-]?\d+)(?:\.0)?",
}
_NON_NULL_COLUMNS = ("invoice_ts",)
_OPTIONAL_HEADER_NAMES = ("Description", "Country")


def has_archive(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` has an export archive, which takes precedence over CSV files."""
    return exists(spark, table_path(data_dir, EXPORT_ARCHIVE))


def has_csv_files(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains CSV export files."""
    return glob_exists(spark, join_path(data_dir, FILE_PATTERN))


def compute_exports_digest(spark: SparkSession, data_dir: str) -> str:
    """Compute a digest for detecting changes to the exports in ``data_dir``."""
    if has_archive(spark, data_dir):
        return compute_listing_digest(spark, table_path(data_dir, EXPORT_ARCHIVE))
    require_csv_files(spark, data_dir)
    return compute_listing_digest(spark, data_dir, FILE_PATTERN)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export records in ``data_dir``, excluding headers and empty records."""
    if has_archive(spark, data_dir):
        return extract_archive_records(read_export_archive(spark, data_dir))
    return read_csv_records(spark, data_dir)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the CSV files in ``data_dir``. Large files are split across tasks."""
    require_csv_files(spark, data_dir)
    return extract_file_records(read_file_lines(spark.read, data_dir))


def require_csv_files(spark: SparkSession, data_dir: str) -> None:
    """Raise if ``data_dir`` has no CSV files, or has hidden ones that Spark would silently skip."""
    if not has_csv_files(spark, data_dir):
        raise MissingInputError(
            f"{data_dir} holds neither {EXPORT_ARCHIVE}.parquet nor CSV files"
        )
    if hidden_paths := glob_paths(spark, join_path(data_dir, f"[_.]{FILE_PATTERN}")):
        raise UnreadableInputError(
            f"Spark reads no file whose name starts with _ or .: {hidden_paths}"
        )


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, data_dir: str
) -> DataFrame:
    """Read the raw lines of the CSV files, each with the start ``offset`` of its file split.

    Spark's CSV reader is not used because it drops whitespace-only lines.
    """
    lines = reader.text(data_dir, lineSep="\n", pathGlobFilter=FILE_PATTERN)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    text = decode(col("value").cast("binary"), ENCODING)
    return lines.select(
        xxhash64(file_name).alias("file_id"),
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("offset"),
        regexp_replace(text, r"\r\z", "").alias("record"),
    )


def extract_file_records(lines: DataFrame) -> DataFrame:
    """Drop empty lines and each file's first line from the output of ``read_file_lines``."""
    headers = _extract_headers(lines.filter("offset = 0"))
    if mismatch_count := headers.filter(
        ~_parse_header_names().eqNullSafe(array_literal(EXPORT_HEADER))
    ).count():
        log.warning(
            "%d files with an unusual header are read in the usual column order",
            mismatch_count,
        )
    return _drop_header_rows(lines.filter("record != ''"), headers).drop("header")


def extract_archive_records(archive: DataFrame) -> DataFrame:
    """Split archived files into records and repartition so large files are parsed in parallel."""
    records = _explode_archive_lines(archive).filter("offset > 0 AND record != ''")
    return records.repartition("file_id", "offset").drop("offset")


def read_by_header(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return each export's ``header`` (its first non-empty record) and the data records.

    Both DataFrames include the header's column ``names`` and its validation error in ``fault``,
    which is null for a valid header.
    """
    if has_archive(spark, data_dir):
        files = read_export_archive(spark, data_dir)
        lines = _explode_archive_lines(files).repartition("file_id", "offset")
    else:
        require_csv_files(spark, data_dir)
        lines = read_file_lines(spark.read, data_dir)
        names = (unquote(path.rpartition("/")[2]) for path in lines.inputFiles())
        files = create_constant_table(spark, "file_name string", file_name=names)
        files = files.withColumn("file_id", xxhash64("file_name"))
    lines = lines.filter("record != ''")

    names = col("names")
    required = array_literal(
        name for name in EXPORT_HEADER if name not in _OPTIONAL_HEADER_NAMES
    )
    missing = array_except(required, names)
    header_error = (
        when(names.isNull(), "unclosed quote")
        .when(size(array_distinct(names)) < size(names), "repeated name")
        .when(size(missing) > 0, concat(lit("lacks "), array_join(missing, ", ")))
    )
    headers = (
        _extract_headers(lines)
        .withColumn("names", _parse_header_names())
        .withColumn("fault", header_error)
    )
    files = files.select("file_id", "file_name").join(headers, "file_id", "left")
    return files, _drop_header_rows(lines, headers).drop("header")


def check_records(records: DataFrame) -> DataFrame:
    """Parse and validate records in a single pass. The result can be partitioned by ``status``.

    An ``accepted`` row has the typed line columns. A ``rejected`` row has its raw text in
    ``record`` and the first failed rule in ``reason``. Spark's CSV parser is not used because it
    silently repairs unclosed quotes and parses the price ``"2,40"`` as 240.

    Records from ``read_by_header`` are parsed using their header ``names``, with extra columns
    collected in the ``further`` map. Other records are parsed in the default column order.
    """
    has_header_names = "names" in records.columns
    names = col("names") if has_header_names else array_literal(EXPORT_HEADER)

    def get_field(name: str | Column) -> Column:
        return _unquote(get("fields", array_position(names, name).cast("int") - 1))

    parsed_df = records.withColumn("fields", _fields("record")).withColumns(
        {column: get_field(name) for name, column in EXPORT_HEADER.items()}
    )
    typed_df = parsed_df.withColumns(
        {f"typed_{name}": _parse_typed_column(name) for name in _VALUE_PATTERNS}
    )

    reason = when(
        col("fault").isNotNull() if has_header_names else lit(False), "header"
    )
    reason = reason.when(~array_size("fields").eqNullSafe(size(names)), "field_count")
    for name in _VALUE_PATTERNS:
        expects_value = lit(name in _NON_NULL_COLUMNS) | col(name).isNotNull()
        reason = reason.when(expects_value & col(f"typed_{name}").isNull(), name)

    # Explode a one-element array to stop Catalyst from inlining the parse into downstream filters.
    validated_df = typed_df.withColumn("reason", explode(array(reason)))
    is_accepted = col("reason").isNull()
    values = {
        name: col(f"typed_{name}" if name in _VALUE_PATTERNS else name)
        for name in LINE_COLUMNS
    }
    if has_header_names:
        extra_names = array_except(names, array_literal(EXPORT_HEADER))
        values["further"] = map_from_arrays(
            extra_names, transform(extra_names, get_field)
        )
    return validated_df.select(
        "file_id",
        "file_name",
        *[when(is_accepted, value).alias(name) for name, value in values.items()],
        when(~is_accepted, col("record")).alias("record"),
        "reason",
        when(is_accepted, "accepted").otherwise("rejected").alias("status"),
    )


def require_valid_records(checked: DataFrame) -> DataFrame:
    """Raise if all materialized records were rejected, as the input is probably not an export."""
    counts = dict(checked.groupBy("status").count().collect())
    if rejected_count := counts.get("rejected"):
        if "accepted" not in counts:
            raise UnreadableInputError(
                f"All {rejected_count} records are broken; see export_rejects"
            )
        log.warning(
            "Left out %d broken records; the job export_rejects lists them",
            rejected_count,
        )
    return checked


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Return the accepted records as typed invoice lines with their file ID."""
    return checked.filter(col("status") == "accepted").select("file_id", *LINE_COLUMNS)


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return the rejected records with their source file and rejection reason."""
    rejected_df = checked.filter(col("status") == "rejected")
    return rejected_df.select("file_id", "file_name", "record", "reason")


def _explode_archive_lines(archive: DataFrame) -> DataFrame:
    lines = posexplode(split(decode("content", ENCODING), r"\r?\n"))
    return archive.select("file_id", "file_name", lines.alias("offset", "record"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``. Lines sharing an offset must be in order."""
    indexed_df = lines.withColumn(
        "place", struct("offset", monotonically_increasing_id())
    )
    return materialize(
        indexed_df.groupBy("file_id").agg(min_by("record", "place").alias("header"))
    )


def _drop_header_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to their file's header and drop one header row. Duplicates remain as records."""
    lines = join_by_key(lines.drop("offset"), headers, "file_id")
    header_counts = lines.filter("record = header").groupBy(*lines.columns).count()
    duplicates = header_counts.filter("count > 1").withColumn(
        "count", expr("explode(sequence(2, count))")
    )
    return lines.filter("record != header").union(duplicates.drop("count"))


def _fields(column_name: str) -> Column:
    """Split a CSV record into raw fields, returning null if its quoting is malformed."""
    terminated = concat(column_name, lit(","))
    is_well_formed = terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z")
    return when(is_well_formed, regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1))


def _parse_header_names() -> Column:
    return transform(
        _fields("header"), lambda field: coalesce(_unquote(field), lit(""))
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_typed_column(name: str) -> Column:
    return regexp_extract(name, rf"\A{_VALUE_PATTERNS[name]}\z", 1).try_cast(
        LINE_TYPES[name]
    )
