"""File-based store that commits job outputs atomically.

Spark writes each output to a new directory. A versioned JSON manifest lists the directories of
each table and is committed with a single rename. This makes multi-table changes atomic, hides
partial writes from failed jobs, and gives running readers snapshot isolation.
Files are never overwritten or deleted; ``Store.superseded`` lists the paths that can be expired.

A store supports one writer at a time. On a write conflict, the later commit fails with no effect.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arpent.errors import ConcurrentWriteError, MissingInputError
from arpent.sources.files import Files
from arpent.sources.formats import PARQUET, FileFormat
from arpent.sources.tables import SCHEMAS, table_path
from arpent.sources.workspace import get_scratch_dir

_MANIFESTS_DIR = "_manifests"
UNPARTITIONED = ""


def _get_dataset_dir(root: str, name: str) -> str:
    return f"{root}/{name.partition('.')[0]}"


def _build_empty_table_metadata(
    schema: StructType, file_format: FileFormat
) -> dict[str, Any]:
    return {
        "source": file_format.source,
        "options": file_format.read_options,
        "schema": schema.toNullable().jsonValue(),
        "folders": {},
    }


def _build_input_table_metadata(data_dir: str, name: str) -> dict[str, Any]:
    path = table_path(data_dir, name)
    metadata = _build_empty_table_metadata(StructType.fromDDL(SCHEMAS[name]), PARQUET)
    return metadata | {"input": path, "folders": {UNPARTITIONED: [path]}}


class Snapshot:
    """A read-only view of the tables and files listed in one manifest."""

    def __init__(
        self, spark: SparkSession, files: Files, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self._files = files
        self._manifest = manifest

    def _entry(self, section: str, name: str) -> Any:
        if name not in self._manifest[section]:
            raise MissingInputError(f"The store doesn't hold {name}")
        return self._manifest[section][name]

    def _load(self, metadata: dict[str, Any], paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        reader = (
            self.spark.read.format(metadata["source"])
            .schema(schema)
            .options(**metadata["options"])
        )
        managed_paths = [path for path in paths if path != metadata.get("input")]
        if managed_paths == paths:
            return reader.load(managed_paths)
        # Read the input table separately because it may have its own partition directories.
        input_df = reader.load(metadata["input"]).selectExpr(*schema.names)
        return (
            input_df.unionByName(reader.load(managed_paths))
            if managed_paths
            else input_df
        )

    def has(self, name: str) -> bool:
        """Return whether a table or file with this name exists."""
        return name in self._manifest["tables"] or name in self._manifest["files"]

    def mark(self, name: str) -> int | None:
        """Return a progress marker stored with the data, such as the last batch ID, if set."""
        return self._manifest["marks"].get(name)

    def partitions(self, name: str) -> list[str]:
        """Return a table's sorted partition keys, or an empty list if the table is missing."""
        return sorted(self._entry("tables", name)["folders"]) if self.has(name) else []

    def folders(self, name: str, partitions: Iterable[Any] | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        paths_by_partition = self._entry("tables", name)["folders"]
        keys = (
            paths_by_partition
            if partitions is None
            else {str(key) for key in partitions}
        )
        return [
            path for key in sorted(keys) for path in paths_by_partition.get(key, [])
        ]

    def schema(self, name: str) -> StructType:
        """Return a table's schema from the manifest, without listing its files."""
        return StructType.fromJson(self._entry("tables", name)["schema"])

    def read(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._load(self._entry("tables", name), self.folders(name, partitions))

    def read_folders(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given data directories of a table, whether current or superseded."""
        metadata = self._entry("tables", name)
        options = metadata["options"] | {"recursiveFileLookup": "true"}
        return self._load(metadata | {"options": options}, paths)

    def path(self, name: str) -> str:
        """Return the path of a report, model or other file."""
        return self._entry("files", name)

    def read_text(self, name: str) -> str:
        """Read a report as text."""
        return self._files.read_text(self.path(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON report."""
        return json.loads(self.read_text(name))

    def locations(self) -> dict[str, list[str]]:
        """Return the paths of each table and file, for readers that don't use this library."""
        table_paths = {name: self.folders(name) for name in self._manifest["tables"]}
        return table_paths | {
            name: [path] for name, path in self._manifest["files"].items()
        }


class Transaction(Snapshot):
    """Uncommitted changes to a store. Reads within a transaction see its own writes."""

    def __init__(
        self, spark: SparkSession, files: Files, manifest: dict[str, Any], root: str
    ) -> None:
        super().__init__(spark, files, manifest)
        self._root = root

    def _new_folder(self, name: str) -> str:
        return f"{_get_dataset_dir(self._root, name)}/{uuid.uuid4().hex}"

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: FileFormat,
        partition_by: str | None,
    ) -> dict[str, Any]:
        """Write ``rows`` to a new directory and return table metadata for that write alone."""
        output_dir = self._new_folder(name)
        writer = rows.write.format(file_format.source).options(
            **file_format.write_options
        )
        writer.save(output_dir, partitionBy=partition_by)
        fields = [field for field in rows.schema if field.name != partition_by]
        metadata = _build_empty_table_metadata(StructType(fields), file_format)
        if partition_by:
            for subdir in self._files.names_in(output_dir):
                metadata["folders"][subdir.partition("=")[2]] = [
                    f"{output_dir}/{subdir}"
                ]
        else:
            metadata["folders"][UNPARTITIONED] = [output_dir]
        return metadata

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite the entire table with ``rows``.

        The ``partition_by`` column only supplies partition keys; it is excluded from the schema.
        """
        self._manifest["tables"][name] = self._write(
            name, rows, file_format, partition_by
        )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        file_format: FileFormat = PARQUET,
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        new_metadata = self._write(name, rows, file_format, partition_by)
        self._manifest["tables"].setdefault(name, new_metadata)["folders"].update(
            new_metadata["folders"]
        )

    def drop_partitions(self, name: str, partitions: Iterable[Any]) -> None:
        """Drop the given partitions from a table."""
        for key in partitions:
            self._entry("tables", name)["folders"].pop(str(key), None)

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Create an empty Parquet table if it doesn't already exist."""
        self._manifest["tables"].setdefault(
            name, _build_empty_table_metadata(schema, PARQUET)
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to a Parquet table, creating it if needed, and read back the appended rows."""
        new_metadata = self._write(name, rows, PARQUET, partition_by)
        metadata = self._manifest["tables"].setdefault(
            name, new_metadata | {"folders": {}}
        )
        for key, paths in new_metadata["folders"].items():
            metadata["folders"].setdefault(key, []).extend(paths)
        return self._load(
            new_metadata, [path for (path,) in new_metadata["folders"].values()]
        )

    def merge_appends(self) -> None:
        """Compact each partition's appends into one directory, leaving its base directory as is."""
        for name, metadata in self._manifest["tables"].items():
            for key, (base_path, *appended_paths) in metadata["folders"].items():
                if len(appended_paths) > 1:
                    appended_df = self._load(metadata, appended_paths).hint("rebalance")
                    new_metadata = self._write(name, appended_df, PARQUET, None)
                    metadata["folders"][key] = [
                        base_path,
                        *new_metadata["folders"][UNPARTITIONED],
                    ]

    def new_path(self, name: str) -> str:
        """Register and return a new path for a custom writer, to be committed as ``name``."""
        self._manifest["files"][name] = f"{self._new_folder(name)}/{name}"
        return self.path(name)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text report."""
        self._files.create_text(self.new_path(name), text)

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON report, with dates and times in ISO 8601 format."""
        text = json.dumps(
            content,
            indent=2,
            ensure_ascii=False,
            default=lambda value: value.isoformat(),
        )
        self.write_text(name, text + "\n")

    def set_mark(self, name: str, value: int) -> None:
        """Set a progress marker that commits with the data, so a restarted job can resume."""
        self._manifest["marks"][name] = value


class Store(Snapshot):
    """The committed outputs under a root directory, as of the last open, refresh or commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, Files(spark, str(root)), {"tables": {}, "files": {}, "marks": {}}
        )
        self.root = self._files.absolute(str(root))
        self.version = 0
        self.refresh()

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{_MANIFESTS_DIR}/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list all manifests.
        """
        latest, step = self.version, 1
        while step:
            if self._files.exists(self._manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        latest = self._latest_version()
        if latest > self.version:
            manifest = json.loads(self._files.read_text(self._manifest_path(latest)))
            manifest["tables"] = self._manifest["tables"] | manifest["tables"]
            self._manifest, self.version = self._manifest | manifest, latest

    @property
    def data_dir(self) -> str:
        """The store's source data directory, or the root itself for a plain data directory."""
        return self._manifest.get("data_dir", self.root)

    def folder_of(self, name: str) -> str:
        """Return the directory containing all versions of a table or file."""
        return _get_dataset_dir(self.root, name)

    def has_input(self, name: str) -> bool:
        """Return whether the input table exists in the store or its data directory."""
        path = table_path(self.data_dir, name)
        return self.has(name) or Files(self.spark, path).exists(path)

    def has_changed(self, name: str) -> bool:
        """Return whether the store's version of an input table differs from the source table."""
        return self.has(name) and self.folders(name) != [
            table_path(self.data_dir, name)
        ]

    def read_input(self, name: str) -> DataFrame:
        """Read an input table from the store, falling back to its data directory."""
        if self.has(name):
            return self.read(name)
        metadata = _build_input_table_metadata(self.data_dir, name)
        return self._load(metadata, [metadata["input"]])

    def start_from(self, data_dir: str, *names: str) -> "Store":
        """Initialize tables missing from the store as shallow clones of input tables.

        A clone references the input's immutable files, so no data is copied.
        Tables missing from the input are skipped.
        """
        source = Store(self.spark, data_dir)
        self._manifest["data_dir"] = source.data_dir
        for name in names:
            if not self.has(name) and source.has_input(name):
                metadata = source._manifest["tables"].get(name)
                self._manifest["tables"][name] = (
                    metadata or _build_input_table_metadata(source.data_dir, name)
                )
        return self

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits atomically on exit, or aborts if the block raises."""
        manifest = copy.deepcopy(self._manifest)
        version = self.version + 1
        yield Transaction(self.spark, self._files, manifest, self.root)
        temp_path = f"{self.root}/{_MANIFESTS_DIR}/_draft-{uuid.uuid4().hex}"
        self._files.create_text(temp_path, json.dumps(manifest))
        if not self._files.rename_if_free(temp_path, self._manifest_path(version)):
            raise ConcurrentWriteError(f"Another writer changed {self.root}")
        self._manifest, self.version = manifest, version

    def superseded(self) -> list[str]:
        """List directories not referenced by the current manifest: old versions and aborted writes.

        Rows deleted from a table remain on disk until these directories are expired.
        """
        referenced_paths = {
            path for paths in self.locations().values() for path in paths
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        candidates = []
        for dataset_dir in set(map(self.folder_of, self.locations())):
            for version in self._files.names_in(dataset_dir):
                version_dir = f"{dataset_dir}/{version}"
                if version_dir in referenced_parents:
                    candidates += [
                        f"{version_dir}/{child}"
                        for child in self._files.names_in(version_dir)
                    ]
                else:
                    candidates.append(version_dir)
        return sorted(set(candidates) - referenced_paths)


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at ``root`` or, if unset, a temporary store deleted on application exit."""
    return Store(spark, root or get_scratch_dir(spark))
