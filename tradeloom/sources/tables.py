"""Published tables: plain Parquet with Hive-style partitioning, readable by any engine."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.functions.codes import in_years
from tradeloom.session import run_concurrently
from tradeloom.sources.dealing import PartitionedRows, on_disk
from tradeloom.sources.folders import (
    supports_direct_io,
    read_folders,
    write_partitioned,
)
from tradeloom.sources.locations import (
    Location,
    build_partition_glob,
    parse_partition_values,
)
from tradeloom.sources.mounted import FILE_METADATA, ROW_INDEX, scan_partitions
from tradeloom.sources.reading import (
    validate_schema,
    conform_to_schema,
    create_empty_df,
    read_validated,
)


@dataclass(frozen=True)
class Table:
    """A table defined by its location under an output root, schema and partition columns."""

    root: Location
    name: str
    schema: StructType
    folders: tuple[str, ...] = ()

    @property
    def location(self) -> Location:
        return self.root / self.name

    def exists(self) -> bool:
        return self.location.exists()

    def is_published(self) -> bool:
        """Return whether the table exists and was written by a tradeloom job."""
        return self._claim_note.exists() and self.exists()

    def part(self, value: str) -> Table:
        """Return one top-level partition as a table. Writing it leaves the others intact."""
        column, *subpartition_columns = self.folders
        name = f"{self.name}/{column}={value}"
        return Table(
            self.root,
            name,
            _drop_fields(self.schema, [column]),
            tuple(subpartition_columns),
        )

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given years without listing the other partitions."""
        if years is None:
            return read_folders(self.location, self.schema, self.folders)
        return self.read_where({"year": years})

    def read_where(self, filters: Mapping[str, Collection]) -> DataFrame:
        """Read rows matching each column's allowed values, without listing other partitions."""
        partition_columns = self.stored_folders()
        depth = max(
            (
                index + 1
                for index, name in enumerate(partition_columns)
                if name in filters
            ),
            default=0,
        )
        paths = self._matching(partition_columns[:depth], filters) if depth else []
        if depth and not paths:
            return create_empty_df(self.root.spark, self.schema)
        df = read_folders(self.location, self.schema, partition_columns, only=paths)
        for name, values in filters.items():
            df = df.where(F.col(name).isin(list(values)))
        return df

    def scan(
        self, years: Collection[int] | None = None, with_files: bool = False
    ) -> DataFrame:
        """Like `read`, but optimised for full scans: downstream filters may not prune files.

        In exchange, reporter partitions on a mounted file system are much cheaper to list and open.
        `with_files` adds each row's `file_path` (which identifies a file within the table),
        `file_size`, and zero-based `row_index` in that file.
        """
        partition_columns = self.stored_folders()
        metadata_fields = [*FILE_METADATA, ROW_INDEX] if with_files else []
        schema = StructType([*self.schema, *metadata_fields])
        paths = []
        if years is not None and "year" in partition_columns:
            paths = self._matching(
                partition_columns[: partition_columns.index("year") + 1],
                {"year": years},
            )
            if not paths:
                return create_empty_df(self.root.spark, schema)
        if (
            supports_direct_io(self.location, partition_columns)
            and (paths or years is None)
            and self.exists()
        ):
            return scan_partitions(self.location, schema, partition_columns, only=paths)
        return self.read(years).select(
            "*", *[f"_metadata.{field.name}" for field in metadata_fields]
        )

    def read_as_stored(self) -> DataFrame:
        """Read all rows, including any published columns outside the declared schema."""
        return read_validated(self.location, self.schema, keep_others=True)

    def check(self) -> Table:
        """Validate every file against the schema, in case it was written externally."""
        validate_schema(self.location, self.schema)
        return self

    def stored_folders(self) -> tuple[str, ...]:
        """Return the partition columns on disk, or the configured ones if there is no data.

        Partial reads and writes follow the existing layout, regardless of the configured one.
        """
        sample_file = self.location.first_data_file()
        return (
            self.folders
            if sample_file is None
            else tuple(parse_partition_values(sample_file))
        )

    def write(
        self, data: DataFrame | PartitionedRows, years: Collection[int] | None = None
    ) -> Table:
        """Overwrite the whole table, or only the partitions for `years` if given."""
        self._claim()
        if years is None:
            write_partitioned(
                data, self.location, self.schema, self.folders, overwrite="static"
            )
        elif years:
            self._write_years(data.where(in_years(years)), years)
        return self

    def store(
        self,
        rows: PartitionedRows,
        years: Collection[int] | None,
        exit_stack: ExitStack | None,
    ) -> PartitionedRows:
        """Write the rows and return them for downstream reuse until `exit_stack` is closed.

        Until then, the `placed` rows stay persisted with their partitioning, and the `loose` rows
        are read back from the table. Without `exit_stack`, reusing either recomputes them.
        """
        if exit_stack is None:
            self.write(rows, years)
            return rows
        rows = replace(
            rows,
            placed=exit_stack.enter_context(
                on_disk(conform_to_schema(rows.placed, self.schema))
            ),
        )
        self.write(rows, years)
        if rows.is_loose is None:
            return rows
        return replace(rows, loose=self.scan(years).where(rows.is_loose))

    @property
    def _claim_note(self) -> Location:
        return self.root / "_tables" / self.name

    def _claim(self) -> None:
        """Create an ownership marker in the root. Raise if an unowned location contains files."""
        if not self._claim_note.exists():
            if self.location.is_file() or self.location.glob("*"):
                raise FileExistsError(
                    f"{self.location.path} holds files that no job here wrote"
                )
            self._claim_note.create_text("")

    def _matching(
        self, folders: Sequence[str], filters: Mapping[str, Collection]
    ) -> list[str]:
        patterns = [build_partition_glob(name, filters.get(name)) for name in folders]
        return self.location.glob("/".join(patterns)) if all(filters.values()) else []

    def _write_years(
        self, data: DataFrame | PartitionedRows, years: Collection[int]
    ) -> None:
        """Overwrite the given years, appending any that have no partition yet.

        Dynamic partition overwrite only replaces partitions that receive rows, which is usually
        all of a year's. If old files remain in a year directory, a reporter or flow has been
        removed. That directory is then rewritten in full by a single job, regardless of how many
        of its partitions are stale.
        """
        partition_columns = self.stored_folders()
        if "year" not in partition_columns:
            raise ValueError(f"{self.location.path} has no year folders")
        depth = partition_columns.index("year") + 1
        year_paths = self._matching(partition_columns[:depth], {"year": years})
        existing_years = {
            int(parse_partition_values(path)["year"]) for path in year_paths
        }
        if new_years := set(years) - existing_years:
            new_data = data.where(in_years(new_years))
            write_partitioned(
                new_data, self.location, self.schema, partition_columns, append=True
            )
        if not existing_years:
            return
        data, old_files_df = data.where(
            in_years(existing_years)
        ), self._surviving_files(year_paths)
        write_partitioned(
            data, self.location, self.schema, partition_columns, overwrite="dynamic"
        )

        def overwrite_partition(path: str) -> None:
            rows = data
            partition_values = parse_partition_values(path)
            for name, value in partition_values.items():
                rows = rows.where(
                    F.col(name) == F.lit(value).cast(self.schema[name].dataType)
                )
            schema = _drop_fields(self.schema, partition_values)
            write_partitioned(
                rows,
                self.location / path,
                schema,
                partition_columns[depth:],
                overwrite="static",
            )

        year_path = F.array_join(
            F.slice(F.split("path", "/"), -len(partition_columns) - 1, depth), "/"
        )
        stale_partitions = old_files_df.select(year_path).distinct().collect()
        run_concurrently(
            self.root.spark,
            [partial(overwrite_partition, path) for (path,) in stale_partitions],
        )

    def _surviving_files(self, paths: Sequence[str]) -> DataFrame:
        """List files under `paths` now, returning the `path` of those that remain at evaluation."""
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        escaped_paths = [(self.location / path).escaped for path in paths]
        files_df = self.root.spark.read.load(escaped_paths, "binaryFile", **options)
        return files_df.where(F.col("length") > 0).select("path")


def _drop_fields(schema: StructType, names: Collection[str]) -> StructType:
    return StructType([field for field in schema if field.name not in names])
