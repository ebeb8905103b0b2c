"""Parquet tables with idempotent writes, so retrying after a crash creates no duplicates.

Every write is a named, atomic *commit*; repeating a commit name is a no-op. A table supports one
writer at a time and any number of readers.

A table that is queried on every batch can sort its files by a hash *bucket* of the key, stored in
the ``shelf`` column. Reads then skip row groups that contain none of the batch's buckets.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from txnrisk.schemas import to_ddl
from txnrisk.storage.files import Location, Owned

_BATCH_BYTES_PER_CORE = 2**29
_LEAST_BATCH_BYTES = 64 * 2**30
_LARGE_ROW_GROUP = 50_000
_SHELVES = 2**14


def write_once(
    rows: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table unless an earlier run completed it, and return the stored rows."""
    target.create_atomically(
        lambda staging: rows.write.parquet(str(staging), partitionBy=partition_by)
    )
    return target.spark.read.schema(rows.schema).parquet(str(target))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, sized to give each core a few tasks."""
    return max(
        _LEAST_BATCH_BYTES,
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )


def repartition_if_unsplittable(rows: DataFrame, source: Location) -> DataFrame:
    """Repartition a scan across all cores if ``source`` is a file with a few large row groups.

    A row group cannot be split across tasks. The shuffle pays off before work that costs far more
    than moving a row, such as parsing JSON. A scan with enough parallelism is returned unchanged.
    """
    cores = source.spark.sparkContext.defaultParallelism
    group_sizes = source.row_group_sizes() if source.is_file() else []
    max_group_size = max(group_sizes, default=0)
    has_low_parallelism = 2 * sum(group_sizes) <= cores * max_group_size
    if max_group_size > _LARGE_ROW_GROUP and has_low_parallelism:
        return rows.repartition(cores, "_metadata.row_index")
    return rows


def conform_to_schema(rows: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Select the columns of ``layout`` in order and cast them to their declared types."""
    casts = [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in layout.items()]
    return rows.selectExpr(*casts)


def bucket_of(key: Column | str) -> Column:
    """Return a key's hash bucket. The count is fixed, so a batch's buckets are safe to collect."""
    return pmod(xxhash64(key), lit(_SHELVES)).cast("int")


def _write_commit(
    rows: DataFrame, layout: Mapping[str, str], target: Location, shelf: Column | None
) -> Owned | None:
    def write(staging: Location) -> None:
        output_df = conform_to_schema(rows, layout)
        if shelf is not None:
            output_df = output_df.withColumn("shelf", shelf).sortWithinPartitions(
                "shelf"
            )
        output_df.write.parquet(str(staging))

    return target.create_atomically(write)


def _scan(
    spark: SparkSession,
    layout: Mapping[str, str],
    folders: Sequence[Location],
    shelves: Collection[int] | None,
) -> DataFrame:
    schema = layout if shelves is None else {**layout, "shelf": "int"}
    rows = spark.read.schema(to_ddl(schema)).parquet(
        *map(str, folders), recursiveFileLookup=True
    )
    if shelves is None:
        return rows
    bucket_ids = ", ".join(map(str, shelves)) or "NULL"
    # Unbucketed files may contain any key. Use a union, as an OR prevents row group skipping.
    return (
        rows.filter(f"shelf IN ({bucket_ids})")
        .union(rows.filter("shelf IS NULL"))
        .drop("shelf")
    )


class Table:
    """An append-only table with one folder per commit. It is created if it does not exist."""

    def __init__(
        self, folder: Location, layout: Mapping[str, str], shelf: Column | None = None
    ):
        self.folder = folder.make_folder()
        self.layout = layout
        self.shelf = shelf

    def commit_folder(self, commit: str) -> Location:
        return self.folder / f"commit={commit}"

    def has(self, commit: str) -> bool:
        return self.commit_folder(commit).exists()

    def commits(self) -> list[str]:
        return [name.removeprefix("commit=") for name in self.folder.names()]

    def append(self, rows: DataFrame, commit: str) -> Owned | None:
        """Append ``rows``, conformed to the table schema, unless this commit already exists."""
        return _write_commit(rows, self.layout, self.commit_folder(commit), self.shelf)

    def read(
        self,
        commits: Sequence[str] | None = None,
        shelves: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally restricted to the given commits and buckets."""
        folders = (
            [self.folder] if commits is None else [*map(self.commit_folder, commits)]
        )
        return _scan(self.folder.spark, self.layout, folders, shelves)

    def stream(self) -> DataFrame:
        """Stream all existing and future commits in micro-batches of bounded size."""
        reader = self.folder.spark.readStream.schema(to_ddl(self.layout))
        bounded_reader = reader.option(
            "maxBytesPerTrigger", max_batch_bytes(self.folder.spark)
        )
        return bounded_reader.parquet(str(self.folder), recursiveFileLookup=True)


class _Layer(NamedTuple):
    """A folder of a keyed table, covering merge sequence numbers ``first`` through ``last``."""

    first: int
    last: int
    commit: str

    @classmethod
    def named(cls, name: str) -> "_Layer":
        first, last, commit = name.split("_", 2)
        return cls(int(first), int(last), commit)

    @property
    def name(self) -> str:
        return f"{self.first:010d}_{self.last:010d}_{self.commit}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    ``combine`` holds the aggregates that reduce a key's rows to one. They must be associative and
    commutative and produce the schema's non-key columns, either individually or inside a struct
    named ``row``.

    To avoid rewriting a large table for every small batch, each batch is reduced by key and
    written as a separate layer, and reads merge the layers. A layer is compacted with the newer
    ones once they reach a quarter of its size. Compaction is skipped while there are at most
    ``spare_layers`` on top of the base layer.

    Superseded layers remain readable until the next compaction, and are then deleted by the
    process that wrote them. ``superseded`` lists the few that a stopped process leaves behind.
    """

    _SIZE_RATIO = 4
    # Layers written by this process and not yet deleted, keyed by path.
    _own_layers: dict[str, Owned] = {}

    def __init__(
        self,
        folder: Location,
        layout: Mapping[str, str],
        keys: Sequence[str],
        combine: Sequence[Column],
        spare_layers: int = 0,
        shelf: Column | None = None,
    ):
        self.folder = folder.make_folder()
        self.layout = layout
        self.shelf = shelf
        self._keys = list(keys)
        self._combine = combine
        self._spare_layers = spare_layers
        stored_layers = [_Layer.named(name) for name in folder.names()]
        self._commits = {layer.commit for layer in stored_layers}
        self._layers: list[_Layer] = []
        for layer in sorted(
            stored_layers, key=lambda layer: (layer.first, -layer.last)
        ):
            if not self._layers or layer.first > self._layers[-1].last:
                self._layers.append(layer)

    def has(self, commit: str) -> bool:
        return commit in self._commits or self._receipt(commit).exists()

    def merge(self, changes: DataFrame, commit: str) -> None:
        """Upsert ``changes`` by key, unless this commit has already been merged."""
        if self.has(commit):
            return
        sequence_no = self._layers[-1].last + 1 if self._layers else 0
        self._write(changes, _Layer(sequence_no, sequence_no, commit))
        self._commits.add(commit)
        if len(self._layers) > self._spare_layers + 1:
            self._compact()

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        shelves: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the current row per key. ``key_filter`` is applied before layers are merged."""
        rows = self._scan(self._layers, shelves)
        if key_filter:
            rows = key_filter(rows)
        return self._reduce(rows) if len(self._layers) > 1 else rows

    def superseded(self) -> list[str]:
        """Return the paths of layers replaced by compaction. A retention job may delete them."""
        active_names = {layer.name for layer in self._layers}
        return [
            f"{self.folder}/{name}"
            for name in self.folder.names()
            if name not in active_names
        ]

    def _compact(self) -> None:
        to_compact, total_size = [], 0
        for layer in reversed(self._layers):
            size = (self.folder / layer.name).size()
            if to_compact and size > total_size * self._SIZE_RATIO:
                break
            to_compact.insert(0, layer)
            total_size += size
        if len(to_compact) > 1:
            self._remove_superseded()
            self._write(
                self._scan(to_compact),
                to_compact[-1]._replace(first=to_compact[0].first),
            )

    def _remove_superseded(self) -> None:
        for path in self.superseded():
            if owned_folder := self._own_layers.pop(path, None):
                commit = _Layer.named(owned_folder.name).commit
                self._receipt(commit).make_folder()
                self._commits.discard(commit)
                owned_folder.discard()

    def _receipt(self, commit: str) -> Location:
        """Return the marker path that records a merged commit once no layer is named after it."""
        return self.folder / f"_merged/{commit}"

    def _write(self, rows: DataFrame, layer: _Layer) -> None:
        reduced = self._reduce(rows)
        if self.shelf is not None:
            reduced = reduced.repartition(self.shelf)
        if owned_folder := _write_commit(
            reduced, self.layout, self.folder / layer.name, self.shelf
        ):
            self._own_layers[str(owned_folder)] = owned_folder
        self._layers = [older for older in self._layers if older.last < layer.first] + [
            layer
        ]

    def _reduce(self, rows: DataFrame) -> DataFrame:
        reduced = rows.groupBy(*self._keys).agg(*self._combine)
        return reduced.select(
            *[n if n in reduced.columns else f"row.{n}" for n in self.layout]
        )

    def _scan(
        self, layers: Sequence[_Layer], shelves: Collection[int] | None = None
    ) -> DataFrame:
        folders = [self.folder / layer.name for layer in layers]
        return _scan(self.folder.spark, self.layout, folders, shelves)


class Ledger:
    """A JSON table with one record per commit, for job metrics and running totals."""

    def __init__(self, folder: Location, layout: Mapping[str, str]):
        self.folder = folder.make_folder()
        self.layout = layout
        file_names = folder.names()
        self.count = len(file_names)
        self.last: dict = (
            json.loads((folder / file_names[-1]).read_text()) if file_names else {}
        )

    def commits(self) -> set[str]:
        return {
            name.partition("_")[2].removesuffix(".json") for name in self.folder.names()
        }

    def ends_with(self, commit: str) -> bool:
        """Return True if this is the latest commit. A stream only ever retries its latest batch."""
        return self.last.get("commit") == commit

    def total(self, name: str, amount: int) -> int:
        """Return the running total ``name`` plus ``amount``."""
        return self.last.get(name, 0) + amount

    def append(self, record: Mapping[str, object], commit: str) -> None:
        if self.ends_with(commit):
            return
        entry = {**record, "commit": commit}
        target = self.folder / f"{self.count:010d}_{commit}.json"
        target.create_atomically(
            lambda staging: staging.write_text(json.dumps(entry) + "\n")
        )
        self.count += 1
        self.last = entry

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(to_ddl(self.layout)).json(str(self.folder))
