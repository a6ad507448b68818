"""Readers for the input tables: raw records, landing data, revisions and lookups."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.classifications import SOURCES
from tradeloom.session import run_concurrently
from tradeloom.sources.locations import Location
from tradeloom.sources.reading import FORMATS, read_validated, read_stream

_RELEASE_SCHEMAS = {
    **{f"trade_{source}": schemas.TRADE for source in SOURCES},
    "product_correlation": schemas.CORRELATION,
    "product_codes": schemas.PRODUCT_CODES,
    "hs_product_names": schemas.PRODUCT_NAMES,
    "countries": schemas.COUNTRIES,
}
INPUT_SCHEMAS = {
    **_RELEASE_SCHEMAS,
    "hs92_landing": schemas.LANDING,
    "trade_revisions": schemas.REVISIONS,
}
# Tables that are published as supplied, including columns not declared in the schema.
_UNSPLIT_TABLES = ("countries",)
# Tables whose values can contain line breaks.
_MULTILINE_TABLES = (
    "product_codes",
    "hs_product_names",
    "countries",
    "hs92_landing",
    "trade_revisions",
)


class Inputs:
    """Lazily loads the tables in an input directory and validates their schemas.

    A table is a file or directory named `NAME.parquet`, `NAME.orc` or `NAME.csv`, or a Parquet
    directory named `NAME`. Its files are listed once, so all steps of a job see the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self._opened: dict[str, DataFrame] = {}

    def raw(self, source: str) -> DataFrame:
        """Read the raw records for one classification."""
        return self._read(f"trade_{source}")

    def records(self, sources: Sequence[str] = SOURCES) -> dict[str, DataFrame]:
        """Read the raw records for each classification, keyed by source name."""
        dfs = run_concurrently(
            self.spark, [partial(self.raw, source) for source in sources]
        )
        return dict(zip(sources, dfs))

    def correction_bytes(self) -> int:
        """Return the on-disk size of the raw records and their revisions, in bytes."""
        return sum(
            self._find(f"trade_{name}")[0].size() for name in (*SOURCES, "revisions")
        )

    def landing(self) -> DataFrame:
        """Read the HS92 landing data, leaving partition values as unparsed strings."""
        return self._read("hs92_landing")

    def revisions(self) -> DataFrame:
        """Read the feed of revisions to raw records."""
        return self._read("trade_revisions")

    def correlation(self) -> DataFrame:
        """Read the many-to-many mapping table between classifications."""
        return self._read("product_correlation")

    def product_codes(self) -> DataFrame:
        """Read the product codes and descriptions for all classifications."""
        return self._read("product_codes")

    def product_names(self) -> DataFrame:
        """Read the short names and communities of HS92 codes."""
        return self._read("hs_product_names")

    def countries(self) -> DataFrame:
        """Read country codes, names and continents, plus any extra columns in the source."""
        return self._read("countries")

    def record_streams(
        self, files_per_batch: int | None = None
    ) -> dict[str, DataFrame]:
        """Return a streaming DataFrame of raw records for each classification."""
        return {
            source: self._stream(f"trade_{source}", files_per_batch)
            for source in SOURCES
        }

    def revision_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the revision feed as a streaming DataFrame."""
        return self._stream("trade_revisions", files_per_batch)

    def check_release_tables(self) -> None:
        """Raise an error if any raw or lookup table is missing or fails schema validation."""
        run_concurrently(
            self.spark, [partial(self._read, name) for name in _RELEASE_SCHEMAS]
        )

    def _read(self, name: str) -> DataFrame:
        if name not in self._opened:
            location, file_format = self._find(name)
            self._opened[name] = read_validated(
                location,
                INPUT_SCHEMAS[name],
                file_format,
                keep_others=name in _UNSPLIT_TABLES,
                line_breaks=name in _MULTILINE_TABLES,
            )
        return self._opened[name]

    def _stream(self, name: str, files_per_batch: int | None) -> DataFrame:
        location, file_format = self._find(name)
        schema = INPUT_SCHEMAS[name]
        multiline = name in _MULTILINE_TABLES
        return read_stream(location, schema, file_format, files_per_batch, multiline)

    def _find(self, name: str) -> tuple[Location, str]:
        candidates = [(f"{name}.{file_format}", file_format) for file_format in FORMATS]
        for entry, file_format in [*candidates, (name, "parquet")]:
            if (self.folder / entry).exists():
                return self.folder / entry, file_format
        raise FileNotFoundError(f"{self.folder.path} holds no table {name}")
