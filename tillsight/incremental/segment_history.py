"""Customer segment history as a type 2 slowly changing dimension (SCD2)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tillsight.functions.literals import literal
from tillsight.functions.times import month_end
from tillsight.operators.segment_trends import (
    build_monthly_snapshots,
    build_segment_versions,
)
from tillsight.operators.totals import ACTIVITY_KEY
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.batch_tables import INITIAL_BATCH_ID, BatchTable, KeyedTable
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.scratch import cached

_VERSIONS_SCHEMA = "customer_id bigint, valid_from date, valid_to date, segment string, is_current boolean"


class SegmentHistory:
    """One version per customer and run of consecutive months in the same segment."""

    def __init__(self, folder: OutputFolder):
        self.table = KeyedTable(
            folder, "segment_history", _VERSIONS_SCHEMA, ["customer_id", "valid_from"]
        )
        self.basis = BatchTable(
            folder, "segment_history_basis", "month_end date, digest bigint"
        )

    def follow(self, activity: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Sync the history with retail ``activity``, recomputing from the first changed month.

        Changes are detected with a stored checksum of each month's activity. Usually only the open
        month and new months differ; late-arriving lines or cohort changes affect earlier ones.
        """
        row_hash = xxhash64(*ACTIVITY_KEY, "net_spend", lit(str(settings.segment_grid)))
        checksums = activity.groupBy(month_end("invoice_ts").alias("month_end"))
        checksums = checksums.agg(bit_xor(row_hash).alias("digest"))
        months = set(checksums.collect())

        last_batch_id = self.table.next_batch() - 1
        if self.basis.has(last_batch_id):
            changed = months ^ set(
                self.basis.stored([last_batch_id]).drop("batch").collect()
            )
            if not changed:
                return
            since = min(changed).month_end
        else:
            since = date.min
        snapshots = build_monthly_snapshots(activity, settings, first=since)
        if not self.table.has(INITIAL_BATCH_ID):
            since = max(months).month_end if months else since
            self.start(snapshots.filter(f"month_end < {literal(since)}"))
        self.basis.append(self.merge(snapshots, since), checksums)

    def start(self, snapshots: DataFrame) -> None:
        """Write the initial history from monthly snapshots, if not already written."""
        self.table.upsert(INITIAL_BATCH_ID, build_segment_versions(snapshots))

    def merge(self, snapshots: DataFrame, since: date) -> int:
        """Merge snapshots, replacing the history from the month ending on ``since`` onward.

        Only versions that are closed, reopened, inserted or deleted are written. Returns the ID of
        the batch containing these changes.
        """
        cutoff = literal(since)
        existing = self.table.read().filter(f"is_current OR valid_to >= {cutoff}")
        columns = ["customer_id", "month_end", "segment"]
        prior = existing.filter(f"valid_from < {cutoff}").withColumnRenamed(
            "valid_from", "month_end"
        )
        incoming = snapshots.filter(f"month_end >= {cutoff}")
        versions = build_segment_versions(
            prior.select(*columns).union(incoming.select(*columns))
        )
        with cached(versions) as recomputed:
            upserts = recomputed.subtract(existing).withColumn("is_deleted", lit(False))
            deletes = existing.join(recomputed, self.table.key, "left_anti")
            changes = upserts.unionByName(deletes.withColumn("is_deleted", lit(True)))
            self.table.upsert(batch_id := self.table.next_batch(), changes)
        return batch_id

    def read(self) -> DataFrame:
        """Read all segment versions."""
        return self.table.read()
