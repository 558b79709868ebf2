"""Read corpus tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.errors import MissingColumnsError, MissingInputError
from tillsight.sources.files import exists
from tillsight.sources.tables import table_path

# Columns required by the jobs. Tables may have additional columns.
REQUIRED_COLUMNS = {
    "documents": {"doc_id": "long", "text": "string"},
    "benchmark": {"item_id": "long", "text": "string"},
    "labels": {"doc_id": "long", "quality": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, casting the required ones to their expected types."""
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise MissingInputError(f"{data_dir} holds no table {name}.parquet")
    df = spark.read.parquet(path)
    required_columns = REQUIRED_COLUMNS[name]
    if missing := required_columns.keys() - set(df.columns):
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(sorted(missing))}"
        )
    return df.withColumns(
        {column: col(column).cast(dtype) for column, dtype in required_columns.items()}
    )
