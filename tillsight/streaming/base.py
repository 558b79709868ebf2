"""Base class for streaming jobs, which run on a live stream or process a source's backlog."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillsight.sources.outputs import OutputFolder
from tillsight.sources.stages import short_digest
from tillsight.streaming.sources import Source


class StreamJob(ABC):
    """A streaming job that applies each batch to the tables in its output directory.

    Rows may arrive out of order or be replayed after a restart, so ``process`` must be idempotent
    and order-independent. Checkpoints are stored alongside the tables and must stay with them.
    """

    name: str
    input_schema: str

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Apply one batch and complete any previously interrupted batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def start(self, source: Source | DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 hour"``."""
        if isinstance(source, DataFrame):
            source = Source(source, "live", lambda df: [df])

        def process_micro_batch(micro_batch_df: DataFrame, _: int) -> None:
            for batch_df in source.deliveries(micro_batch_df):
                self.process(batch_df)

        checkpoint_path = self.folder.path(
            "checkpoints", self.name, short_digest(source.identity)
        )
        writer = source.stream.writeStream.foreachBatch(process_micro_batch)
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: Source | DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        query = self.start(source, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
