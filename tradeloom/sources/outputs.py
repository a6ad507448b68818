"""Locations and partition layouts of the tables under the output root."""

from enum import Enum

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tradeloom import schemas
from tradeloom.classifications import SOURCES
from tradeloom.schemas import FILING_KEYS, PARTITION_COLUMNS
from tradeloom.sources.journal import CompletedYears, SourceRulesStore
from tradeloom.sources.locations import Location
from tradeloom.sources.scratch import generate_scratch_path
from tradeloom.sources.snapshots import SnapshotTable
from tradeloom.sources.tables import Table

_REPORTER_PARTITIONED_FACTS = ("yrpc", "yrp", "yrc")


class PartitionLayout(Enum):
    """Partition granularity. Each value lists the columns excluded from partitioning."""

    BY_REPORTER = ()
    BY_FLOW = ("reporter_iso",)
    BY_YEAR = ("aggregate_level", "trade_flow", "reporter_iso")

    def folders(self, partition_columns: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(name for name in partition_columns if name not in self.value)


class Outputs:
    """Catalog of the tables under one output root.

    By default, trade tables are partitioned by level, flow, year and reporter, and the large fact
    tables by year and reporter. A coarser `layout` avoids thousands of tiny files on small data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: PartitionLayout = PartitionLayout.BY_REPORTER,
    ):
        self.spark = spark
        self.root = Location(spark, str(root))
        self.layout = layout

    def raw(self, source: str) -> Table:
        """Return a source's partitioned raw table. A root with these can be used as an input."""
        return self._table(f"trade_{source}", schemas.TRADE, *PARTITION_COLUMNS)

    def six_digit_trade(self) -> Table:
        """Return the table of six-digit HS92 rows from all sources, partitioned by source."""
        return self._table(
            "six_digit_trade", schemas.SOURCED_TRADE, "source", *PARTITION_COLUMNS
        )

    def staged(self, source: str) -> Table:
        """Return a source's staging table of four-digit sums, before the largest is selected."""
        return self._table(f"staged_{source}", schemas.TRADE, *PARTITION_COLUMNS)

    def consolidated_trade(self) -> Table:
        """Return the table containing the harmonised four-digit series."""
        return self._table("consolidated_trade", schemas.TRADE, *PARTITION_COLUMNS)

    def fact(self, name: str) -> Table:
        """Return one of the seven fact tables."""
        partition_columns = (
            FILING_KEYS if name in _REPORTER_PARTITIONED_FACTS else ("year",)
        )
        return self._table(name, schemas.FACTS[name], *partition_columns)

    def dimension(self, name: str) -> Table:
        """Return one of the four dimension tables."""
        return self._table(name, schemas.DIMENSIONS[name])

    def release(self) -> dict[str, Table]:
        """Return the sixteen tables of a complete release, keyed by name."""
        tables = [
            self.six_digit_trade(),
            *map(self.staged, SOURCES),
            self.consolidated_trade(),
            *map(self.fact, schemas.FACTS),
            *map(self.dimension, schemas.DIMENSIONS),
        ]
        return {table.name: table for table in tables}

    def manifest(self) -> Table:
        """Return the manifest table, which lists a release's data directories."""
        return self._table("manifest", schemas.MANIFEST)

    def accepted(self, delivery: str) -> Table:
        """Return the table of a delivery's valid rows."""
        partition_columns = ("aggregate_level", "trade_flow", "year")
        return self._table(
            f"deliveries/{delivery}/accepted", schemas.TRADE, *partition_columns
        )

    def quarantine(self, delivery: str) -> Table:
        """Return the table of a delivery's rejected rows, stored as received."""
        return self._table(
            f"deliveries/{delivery}/rejected", schemas.QUARANTINE, "reject_reason"
        )

    def revision_history(self) -> Table:
        """Return the table containing every version of the corrected records."""
        return self._table("revision_history", schemas.REVISION_HISTORY, "year")

    def conversion_weights(self) -> Table:
        """Return the table of weights that allocate each SITC2 code to HS92 headings."""
        return self._table("conversion_weights", schemas.CONVERSION_WEIGHTS)

    def corrected_records(self) -> SnapshotTable:
        """Return the table of raw records from all sources with corrections merged in."""
        return self.snapshots(
            "corrected_records", schemas.SOURCED_TRADE, "source", "year"
        )

    def snapshots(
        self, name: str, schema: StructType, *partition_columns: str
    ) -> SnapshotTable:
        """Return a table that supports in-place updates, such as a streaming sink."""
        return SnapshotTable(
            self.root / name, schema, self.layout.folders(partition_columns)
        )

    def finished_years(self) -> CompletedYears:
        """Return the record of years that the harmonisation job has fully written."""
        return CompletedYears(self.root / "_finished_years")

    def source_rules(self) -> SourceRulesStore:
        """Return the record of the rules used to harmonise the stored series."""
        return SourceRulesStore(self.root / "_source_rules")

    def _table(self, name: str, schema: StructType, *partition_columns: str) -> Table:
        return Table(self.root, name, schema, self.layout.folders(partition_columns))


def create_scratch_outputs(spark: SparkSession) -> Outputs:
    """Create a new output root in the shared directory, with the default partition layout."""
    return Outputs(spark, generate_scratch_path(spark))
