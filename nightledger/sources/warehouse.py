"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are written, so one malformed value
could destroy the table. Instead, every write goes to a new folder, and a numbered manifest then lists the
folders that make up the table. Readers see either the old version or the new one, even when a job reads the
table it is overwriting. In a multi-table commit, the manifests only take effect once their shared commit marker
exists, so a layer is replaced atomically. Each table supports only one writer at a time.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.functions.columns import quoted
from nightledger.session import run_concurrently
from nightledger.sources.catalog import define_view, build_files_query, has_view
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.locations import Location, OwnPath, escape_glob, unique_name
from nightledger.sources.scratch import create_scratch_folder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

_COMMIT_MARKERS_DIR = "_receipts"


@dataclass(frozen=True)
class TableVersion:
    """The contents of a manifest file. `label` identifies the last batch or snapshot written.

    If `receipt` is set, the version is uncommitted until that commit marker exists in the warehouse.
    """

    schema: dict
    folders: list[str]
    partition_by: str | None = None
    label: str | None = None
    receipt: str | None = None


def _filter_partition_folders(folders: list[str], values: Iterable) -> list[str]:
    partition_values = {str(value) for value in values}
    return [
        folder for folder in folders if folder.rpartition("=")[2] in partition_values
    ]


class Table:
    """A versioned table, optionally partitioned by a non-null date or integer column."""

    def __init__(self, location: Location):
        self.location = location
        self._data = location / "data"
        self._pointers = location / "versions"
        self._own_folders: list[OwnPath] = []
        self._own_pointers: list[OwnPath] = []

    def exists(self) -> bool:
        return bool(self._versions(1))

    def label(self) -> str | None:
        """Return the label of the latest committed version, if any."""
        return next((version.label for version in self._versions(1).values()), None)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self._current()
        schema = StructType.fromJson(version.schema)
        folders = (
            version.folders
            if partitions is None
            else _filter_partition_folders(version.folders, partitions)
        )
        spark = self.location.spark
        if not folders:
            return create_local_dataframe(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(
            *[escape_glob((self._data / folder).path) for folder in folders]
        )
        return df.selectExpr(*map(quoted, schema.names))

    def prepare(
        self, frame: DataFrame, partition_by: str | None = None
    ) -> TableVersion:
        """Stage rows in a new folder. Readers cannot see them until the result is passed to `publish`."""
        folder = self._data.new_folder("_write=part")
        try:
            # Each write covers few partitions, so tasks produce few files and no repartition is needed.
            frame.write.parquet(folder.path, mode="append", partitionBy=partition_by)
        except Exception:
            folder.remove()
            raise
        self._own_folders.append(folder)
        if partition_by is None:
            return TableVersion(frame.schema.jsonValue(), [folder.name])
        folders = [
            f"{folder.name}/{name}" for name in folder.names(f"{partition_by}=*")
        ]
        return TableVersion(frame.schema.jsonValue(), folders, partition_by)

    def publish(
        self,
        *staged: TableVersion,
        keep: Iterable[str] = (),
        label: str | None = None,
        receipt: str | None = None,
    ) -> None:
        """Publish a new version made up of the staged writes and the existing folders in `keep`."""
        folders = [*keep, *(folder for write in staged for folder in write.folders)]
        version = TableVersion(
            staged[0].schema, folders, staged[0].partition_by, label, receipt
        )
        latest = self._pointers.names("*.json", last=1)
        number = int(latest[0].removesuffix(".json")) + 1 if latest else 1
        self._own_pointers.append(
            (self._pointers / f"{number:012d}.json").write_text(
                json.dumps(asdict(version))
            )
        )
        if receipt is None:
            self.update_view()

    def define_view(self) -> None:
        """Register a `layer.name` view over the table's current files in the session catalog."""
        version = self._current()
        paths = defaultdict(list)
        for folder in version.folders:
            paths[folder.rpartition("=")[2] if version.partition_by else None].append(
                folder
            )
        schema = StructType.fromJson(version.schema)
        define_view(
            self.location,
            build_files_query(self._data, paths, schema, version.partition_by),
        )

    def update_view(self) -> None:
        """Refresh the table's catalog view, if it has one, to point to the current files."""
        if has_view(self.location):
            self.define_view()

    def replace(
        self,
        frame: DataFrame,
        partition_by: str | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the whole table."""
        self.publish(self.prepare(frame, partition_by), label=label)

    def append(
        self,
        frame: DataFrame,
        partition_by: str | None = None,
        label: str | None = None,
    ) -> None:
        """Append rows without rewriting existing files."""
        self._require_layout(frame, partition_by)
        self.publish(
            self.prepare(frame, partition_by), keep=self.folders(), label=label
        )

    def replace_partitions(
        self,
        frame: DataFrame,
        partition_by: str,
        values: Iterable = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions present in `frame`, and drop any other partitions listed in `values`."""
        self._require_layout(frame, partition_by)
        staged = self.prepare(frame, partition_by)
        existing = self.folders()
        replaced = set(
            _filter_partition_folders(
                existing,
                [*values, *(folder.rpartition("=")[2] for folder in staged.folders)],
            )
        )
        self.publish(
            staged,
            keep=[folder for folder in existing if folder not in replaced],
            label=label,
        )

    def compact(self) -> None:
        """Rewrite the table into fewer, evenly sized files. Needed for tables with frequent appends."""
        version = self._current()
        partition_cols = [version.partition_by] if version.partition_by else []
        self.replace(
            self.read().hint("rebalance", *partition_cols),
            version.partition_by,
            version.label,
        )

    def folders(self) -> list[str]:
        """Return the current version's folders, relative to the table's data folder."""
        return next((version.folders for version in self._versions(1).values()), [])

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Return paths not referenced by the latest versions, for the storage retention policy to delete."""
        referenced = self._used_writes(keep_versions)
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in referenced
        ]

    def stored_rows(self) -> int:
        """Count the rows in all data files, including those of superseded versions."""
        reader = self.location.spark.read.schema(StructType()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(self._data.path)).count()

    def remove_own_superseded(self, keep_versions: int) -> None:
        """Delete manifests and data written by this instance that the latest versions no longer need."""
        retained = self._versions(keep_versions)
        referenced = self._used_writes(keep_versions)
        for owned_paths, live_names in (
            (self._own_pointers, retained),
            (self._own_folders, referenced),
        ):
            for path in [path for path in owned_paths if path.name not in live_names]:
                path.remove()
                owned_paths.remove(path)

    def receipt(self, name: str) -> Location:
        """Return the location of the named commit marker in this table's warehouse."""
        return self.location.parent().parent() / _COMMIT_MARKERS_DIR / name

    def _versions(self, limit: int) -> dict[str, TableVersion]:
        """Return up to `limit` committed versions, newest first, keyed by manifest file name."""
        versions, scanned = {}, 0
        while len(versions) < limit:
            names = self._pointers.names("*.json", scanned + limit - len(versions))[
                ::-1
            ][scanned:]
            if not names:
                break
            scanned += len(names)
            for name in names:
                version = TableVersion(
                    **json.loads((self._pointers / name).read_text())
                )
                if version.receipt is None or self.receipt(version.receipt).exists():
                    versions[name] = version
        return versions

    def _current(self) -> TableVersion:
        for version in self._versions(1).values():
            return version
        raise FileNotFoundError(f"No table at {self.location.path}")

    def _used_writes(self, keep_versions: int) -> set[str]:
        versions = self._versions(keep_versions).values()
        return {
            folder.partition("/")[0]
            for version in versions
            for folder in version.folders
        }

    def _require_layout(self, frame: DataFrame, partition_by: str | None) -> None:
        for version in self._versions(1).values():
            expected = (
                StructType.fromJson(version.schema).simpleString(),
                version.partition_by,
            )
            actual = (frame.schema.simpleString(), partition_by)
            if actual != expected:
                raise ValueError(f"{self.location.path} holds {expected}, not {actual}")


# A table's new contents: a DataFrame, or a factory function if building it triggers Spark jobs.
DataFrameSource = DataFrame | Callable[[], DataFrame]


def publish_atomically(
    staged: Mapping[Table, Sequence[TableVersion]], label: str | None = None
) -> None:
    """Commit staged writes to tables in the same warehouse, so that either all tables change or none do."""
    if not staged:
        return
    commit_marker = unique_name("receipt")
    for table, versions in staged.items():
        table.publish(*versions, label=label, receipt=commit_marker)
    next(iter(staged)).receipt(commit_marker).write_text("")
    for table in staged:
        table.update_view()


def replace_atomically(
    sources: Mapping[Table, DataFrameSource], label: str | None = None
) -> None:
    """Overwrite one or more tables concurrently. If any write fails, all tables are left unchanged."""

    def stage_table(table: Table) -> list[TableVersion]:
        source = sources[table]
        return [table.prepare(source if isinstance(source, DataFrame) else source())]

    spark = next(iter(sources)).location.spark
    publish_atomically(
        dict(zip(sources, run_concurrently(spark, stage_table, sources))), label
    )


class Warehouse:
    """A collection of tables stored as `root/layer/table`."""

    def __init__(self, spark: SparkSession, root: str, default_layer: str = "public"):
        self.spark = spark
        self.root = Location(spark, root)
        self.default_layer = default_layer
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def create_layers(self) -> None:
        """Create any missing layer folders."""
        for layer in LAYERS:
            (self.root / layer).make_folder()

    def table(self, layer: str | None, name: str) -> Table:
        """Return a table by layer and name. The layer name is trimmed, and None selects the default layer."""
        layer = self.default_layer if layer is None else layer.strip()
        return self._tables.setdefault((layer, name), Table(self.root / layer / name))

    def read_layer(self, layer: str, name: str) -> DataFrame:
        """Read a table from the given layer."""
        return self.table(layer, name).read()

    def materialize(
        self,
        frame: DataFrame,
        name: str,
        layer: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with `frame` and read it back. A failed write leaves the table unchanged."""
        table = self.table(layer, name)
        table.replace(frame, partition_by)
        return table.read()

    def replace_tables(
        self,
        layer: str,
        sources: Mapping[str, DataFrameSource],
        label: str | None = None,
    ) -> None:
        """Overwrite the named tables in one layer using `replace_atomically`."""
        replace_atomically(
            {self.table(layer, name): source for name, source in sources.items()}, label
        )

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables, keyed by layer and name."""
        names = [
            (layer, name)
            for layer in self.root.names("[^_]*")
            for name in (self.root / layer).names()
        ]
        return {key: table for key in names if (table := self.table(*key)).exists()}

    def register_views(self) -> None:
        """Register every table as a `layer.name` SQL view without copying data. Later writes refresh the views.

        Tables whose names are unique across layers also get an unqualified temp view in this session.
        """
        self.create_layers()
        tables = self.tables()
        name_counts = Counter(name for _, name in tables)
        for (layer, name), table in tables.items():
            table.define_view()
            if name_counts[name] == 1:
                self.spark.sql(
                    f"CREATE OR REPLACE TEMP VIEW {quoted(name)} AS TABLE {quoted(layer)}.{quoted(name)}"
                )

    def vacuum(self, spared: int = 1) -> list[str]:
        """Delete each table's superseded versions, except the latest `spared`, which readers may still be using.

        Only versions written through this instance are deleted. Unreferenced folders from earlier runs are
        returned for the storage retention policy to handle.
        """
        if spared < 0:
            raise ValueError("The current copy of a table is always kept")
        tables = self.tables().values()
        for table in tables:
            table.remove_own_superseded(spared + 1)
        return [
            folder for table in tables for folder in table.unused_folders(spared + 1)
        ]
