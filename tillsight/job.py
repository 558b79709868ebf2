"""The job interface and its decorator.

A job takes a SparkSession and the input table directory, and returns a DataFrame. Any other
arguments are optional keywords: ``settings``, and ``output_dir`` if the job writes tables.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from tillsight.functions import quote_identifiers

Job = Callable[..., DataFrame]


def job(function: Job) -> Job:
    """Mark a function as a job and cast the decimal columns of its result to double.

    Monetary values remain exact decimals during computation and in stored tables.
    """

    @wraps(function)
    def wrapper(spark: SparkSession, data_dir: str, **options) -> DataFrame:
        return cast_decimals_to_double(function(spark, str(data_dir), **options))

    wrapper.is_job = True
    return wrapper


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {
            n: expr(f"double({q})")
            for n, q in zip(decimal_cols, quote_identifiers(decimal_cols))
        }
    )
