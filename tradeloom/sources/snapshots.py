"""Tables whose updates depend on their existing rows and must therefore commit atomically."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tradeloom.sources.folders import read_folders, write_partitioned
from tradeloom.sources.journal import Journal
from tradeloom.sources.locations import Location, parse_partition_values
from tradeloom.sources.reading import create_empty_df

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]


class SnapshotTable:
    """A table of immutable Parquet partitions, with a journal that tracks the current ones.

    An update writes the changed partitions to a new `snapshot=` directory, then commits them to
    the journal with the ID of the triggering micro-batch. Readers see the previous snapshot until
    the commit. After it, a replay of that batch is detected and skipped.
    """

    def __init__(
        self, location: Location, schema: StructType, folders: tuple[str, ...]
    ):
        self.location = location
        self.schema = schema
        self._journal = Journal(location / "_journal")
        self.folders = tuple(self._journal.latest.get("folders", folders))

    def exists(self) -> bool:
        return self._journal.entry_count > 0

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `df`: just one small tuple per partition."""
        return {
            tuple(map(str, row))
            for row in df.select(*self.folders).distinct().collect()
        }

    def read(self, partitions: set[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        paths = self._current()
        if partitions is not None:
            paths = [path for path in paths if self._partition(path) in partitions]
        if not paths:
            return create_empty_df(self.location.spark, self.schema)
        return read_folders(self.location, self.schema, self.folders, only=paths)

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._commit(df, kept=[], batch_id=None)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the affected partitions with `combine(existing_df, changes_df)`."""
        # Run this first: a stateful stream requires every batch to be consumed, even on replay.
        affected_partitions = self.partitions_of(changes_df)
        is_replay = batch_id is not None and batch_id == self._journal.latest.get(
            "batch_id"
        )
        if affected_partitions and not is_replay:
            unchanged_paths = [
                path
                for path in self._current()
                if self._partition(path) not in affected_partitions
            ]
            self._commit(
                combine(self.read(affected_partitions), changes_df),
                unchanged_paths,
                batch_id,
            )

    def superseded(self) -> list[str]:
        """List the directories the table no longer references, for a retention job to expire."""
        all_paths = self.location.glob(self._pattern("*"))
        return [
            (self.location / path).path
            for path in sorted(set(all_paths) - set(self._current()))
        ]

    def _commit(self, df: DataFrame, kept: list[str], batch_id: int | None) -> None:
        snapshot_id = f"{self._journal.entry_count + 1}-{uuid4().hex}"
        write_partitioned(
            df, self.location / f"snapshot={snapshot_id}", self.schema, self.folders
        )
        paths = kept + self.location.glob(self._pattern(snapshot_id))
        progress = {} if batch_id is None else {"batch_id": batch_id}
        state = {"folders": self.folders, "paths": paths}
        self._journal.record(self._journal.latest | state | progress)

    def _current(self) -> list[str]:
        return self._journal.latest.get("paths", [])

    def _pattern(self, snapshot_id: str) -> str:
        return "/".join(
            [f"snapshot={snapshot_id}", *(f"{name}=*" for name in self.folders)]
        )

    def _partition(self, path: str) -> Partition:
        values = parse_partition_values(path)
        return tuple(values[name] for name in self.folders)
