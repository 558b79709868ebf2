"""Cache the stage outputs of long-running jobs so reruns can skip completed stages."""

import hashlib
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillsight.errors import UnusableOutputError
from tillsight.sources.files import (
    exists,
    compute_listing_digest,
    glob_paths,
    read_text,
    write_text,
)
from tillsight.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


class StageCache:
    """A table cache keyed by ``recipe``, a fingerprint of the inputs and settings.

    Each stage ends by writing an empty marker file named after a hash of the fingerprint and the
    table's file listing. A table is reused only if that hash still matches, so partial writes and
    tables built from different inputs or settings are never treated as cache hits.
    """

    def __init__(self, output: OutputFolder, recipe: str):
        self.output = output
        self.recipe = recipe

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the Parquet table ``name``, writing it from ``build_fn()`` on a cache miss."""
        return self.run(name, lambda: self.output.write(name, build_fn()))

    def run(
        self, name: str, write_fn: Callable[[], DataFrame], file_format: str = "parquet"
    ) -> DataFrame:
        """Return the table ``name``. On a cache miss, ``write_fn()`` must write and return it."""
        spark = self.output.spark
        schema_file = self.output.path(name, "_SCHEMA")
        if self.output.has(name) and exists(spark, self._receipt(name)):
            log.info("%s is finished already", name)
            schema = StructType.fromJson(json.loads(read_text(spark, schema_file)))
            return self.output.read(name, schema, file_format)
        log.info("Building %s", name)
        result_df = write_fn()
        write_text(spark, schema_file, result_df.schema.json())
        write_text(spark, self._receipt(name), "")
        return result_df

    def _receipt(self, name: str) -> str:
        cache_key = f"{self.recipe}; {compute_listing_digest(self.output.spark, self.output.path(name))}"
        return self.output.path(name, f"_RECEIPT_{short_digest(cache_key)}")


def require_matching_fingerprint(output: OutputFolder, recipe: str) -> OutputFolder:
    """Record an incremental output's fingerprint, raising if it differs from the first run's."""
    marker = f"_STARTED_FROM_{short_digest(recipe)}"
    existing_markers = glob_paths(output.spark, output.path("_STARTED_FROM_*"))
    if not all(path.endswith(marker) for path in existing_markers):
        raise UnusableOutputError(
            f"The tables in {output.root} were started from another ledger or with other settings; "
            "use a new folder"
        )
    write_text(output.spark, output.path(marker), recipe)
    return output


def short_digest(text: str) -> str:
    """Return a truncated SHA-256 hex digest suitable for use in file names."""
    return hashlib.sha256(text.encode()).hexdigest()[:32]
