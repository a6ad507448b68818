"""Path and file system utilities for operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark percent-encodes (%XX) in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed via the Hadoop API to support both HDFS and object stores."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def escaped(self) -> str:
        """The path with glob characters escaped, since Spark readers treat every path as a glob."""
        return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", self.path)

    @property
    def qualified(self) -> str:
        """The fully qualified URI, including the scheme so it is not mistaken for a local path."""
        return self._resolve()[1].toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None if the location is only accessible via Hadoop."""
        uri = self._resolve()[1].toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        fs, path = (Location(self.spark, self.escaped) / pattern)._resolve()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def first_data_file(self) -> str | None:
        """Return the relative path of the first data file, if any, without listing the whole tree."""
        for name in self.glob("[^_.]*"):
            if (self / name).is_file():
                return name
            if nested_path := (self / name).first_data_file():
                return f"{name}/{nested_path}"
        return None

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Raise FileExistsError if it already exists."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by another job")


def parse_partition_values(relative_path: str) -> dict[str, str]:
    """Parse the `name=value` segments of a path into partition columns and values."""
    pairs = (part.split("=", 1) for part in relative_path.split("/") if "=" in part)
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def format_partition_dir(name: str, value: object) -> str:
    """Return the `name=value` directory name for a string or integer, using Spark's escaping."""
    return f"{name}={_escape_partition_value(value)}"


def build_partition_glob(name: str, values: Collection | None = None) -> str:
    """Build a glob matching the partition directories for `values`, or all of them if None."""
    if values is None:
        return f"{name}=*"
    escaped_values = map(_escape_partition_value, values)
    return (
        f"{name}={{"
        + ",".join(re.sub("[,}]", r"\\\g<0>", value) for value in escaped_values)
        + "}"
    )


def _escape_partition_value(value: object) -> str:
    text = "" if value is None else str(value)
    return (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        or _HIVE_DEFAULT_PARTITION
    )
