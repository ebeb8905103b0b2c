"""File and folder operations on any Hadoop file system configured for the session."""

from collections.abc import Callable
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, which need not exist yet. ``str`` returns the path for Spark's readers."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the qualified URI, independent of default file system and working directory."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def local_path(self) -> str | None:
        """Return the local file system path, or None if this is on another file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> "Location":
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding those that Spark treats as hidden."""
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def row_group_sizes(self) -> list[int]:
        """Return the number of rows in each row group of a Parquet file."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(reader_class.open(self._fs.getConf(), self._path)) as reader:
            return [group.getRowCount() for group in reader.getRowGroups()]

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified_millis(self, millis: int) -> None:
        self._fs.setTimes(self._path, millis, -1)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def move_to(self, target: "Location") -> "Location":
        """Rename this path to ``target``, which must not exist, and return the new location."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        return target

    def create_atomically(
        self, write_fn: Callable[["Scratch"], object]
    ) -> "Owned | None":
        """Call ``write_fn`` on a hidden sibling staging path, then rename that into place.

        Readers never see partial output, and nothing is overwritten: the first attempt to finish
        wins, and ``write_fn`` is not called once the path exists. If ``write_fn`` discards the
        staging path, nothing is created. Returns the location if this call created it, else None.
        """
        if self.exists():
            return None
        staging = Scratch(
            Location(self.spark, self._path.getParent().toString() or "."), "_draft"
        )
        try:
            write_fn(staging)
            return (
                staging.move_to(self)
                if staging.exists() and not self.exists()
                else None
            )
        finally:
            staging.discard()


class Owned(Location):
    """A location created by this process. Only owned locations can be deleted."""

    def __truediv__(self, name: str) -> "Owned":
        return Owned(self.spark, f"{self._text}/{name}")

    def move_to(self, target: Location) -> "Owned":
        return Owned(self.spark, super().move_to(target))

    def discard(self) -> None:
        self._fs.delete(self._path, True)


class Scratch(Owned):
    """A temporary location with a unique name."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")
