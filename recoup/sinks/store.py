"""Publish multiple tables atomically, so that readers never see partial output.

Overwriting a Parquet folder is neither atomic nor safe to interrupt. A release therefore writes to
new folders, then commits a small numbered manifest that lists the current folders of every table.
A run interrupted before the commit has no visible effect. A store supports one writer at a time.
Runs never delete each other's output, and retention jobs must preserve the manifests.

    <root>/_releases/7.json
    <root>/<table>/<release>-<id>[+<tier>]/[_partition=<key>/]part-*
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from recoup.filesystem import FileSystem
from recoup.operators.frames import no_rows
from recoup.sinks.formats import READ_OPTIONS, save
from recoup.workspace import new_staging_path

FOLDERS_PER_TIER = 16

_PARTITION = "_partition"
_UNPARTITIONED = ""
_DATA_FOLDER = re.compile(r"(?P<release>[0-9]+)-[0-9a-f]{12}(?:\+(?P<tier>[0-9]+))?")


class Snapshot:
    """A view of a store's tables as of one release."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def notes(self) -> dict:
        """Job metadata stored in the manifest, such as the loads already applied."""
        return self._manifest["notes"]

    def partitions(self, table: str) -> list[str]:
        """Return the sorted keys of a table's non-empty partitions."""
        return sorted(self._folders_by_key(table))

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        by_key = self._folders_by_key(table)
        keys = by_key if partitions is None else partitions
        return [
            f"{self.root}/{folder}" for key in keys for folder in by_key.get(key, [])
        ]

    def all_folders(self) -> set[str]:
        """Return the data folders of all tables."""
        return {
            folder
            for table in self._manifest["tables"]
            for folder in self.folders(table)
        }

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. With ``schema``, a missing table reads as empty."""
        if schema is None:
            if table not in self:
                raise LookupError(f"{self.root} has no published table {table!r}")
            schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        folders = self.folders(table, partitions)
        if not folders:
            return no_rows(self.spark, schema)
        file_format = self._manifest["tables"][table]["format"]
        return self.spark.read.load(
            folders, file_format, schema, **READ_OPTIONS[file_format]
        )

    def _folders_by_key(self, table: str) -> dict[str, list[str]]:
        return self._manifest["tables"][table]["folders"] if table in self else {}


class Release(Snapshot):
    """A set of changes committed atomically. A release can read its own uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(spark, root, manifest)
        self.written: list[str] = []

    def replace(self, table: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the entire table with ``df``."""
        self._write(table, df, None, {}, file_format)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column | None,
        keys: Iterable[str],
    ) -> None:
        """Overwrite the partitions in ``keys`` with ``df``, retaining all other partitions."""
        replaced_keys = set(keys)
        retained = {
            k: v
            for k, v in self._folders_by_key(table).items()
            if k not in replaced_keys
        }
        self._write(table, df, partition_col, retained, "parquet")

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` to the table, writing a new folder for each affected partition.

        Uses tiered compaction: once a partition has ``FOLDERS_PER_TIER`` folders in one tier, their
        rows are passed through ``compact`` and written to one folder in the next. Over n appends,
        both the rewrites per row and the tiers per partition are O(log n).
        """
        self._write(table, df, partition_col, self._folders_by_key(table), "parquet")
        for tier in count():
            by_key = self._folders_by_key(table)
            groups = [
                [f for f in folders if _parse_tier(f) == tier]
                for folders in by_key.values()
            ]
            to_compact = {
                f
                for folders in groups
                if len(folders) >= FOLDERS_PER_TIER
                for f in folders
            }
            if not to_compact:
                return
            remaining = {
                key: [f for f in folders if f not in to_compact]
                for key, folders in by_key.items()
            }
            retained = {key: folders for key, folders in remaining.items() if folders}
            paths = [f"{self.root}/{folder}" for folder in to_compact]
            merged_df = self.spark.read.schema(df.schema).parquet(*paths)
            self._write(
                table, compact(merged_df), partition_col, retained, "parquet", tier + 1
            )

    def withdraw(self, table: str) -> None:
        """Remove a table from this release's manifest without deleting its files."""
        self._manifest["tables"].pop(table, None)

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column | None,
        retained: dict,
        file_format: str,
        tier: int = 0,
    ) -> None:
        folder = f"{table}/{self._manifest['number']}-{uuid.uuid4().hex[:12]}"
        folder += f"+{tier}" if tier else ""
        if partition_col is None:
            save(df, f"{self.root}/{folder}", file_format)
            written = {_UNPARTITIONED: folder}
        else:
            keyed_df = df.withColumn(_PARTITION, partition_col.cast("string"))
            save(keyed_df, f"{self.root}/{folder}", file_format, partitionBy=_PARTITION)
            written = _list_partition_folders(FileSystem(self.spark, self.root), folder)
        self.written.extend(f"{self.root}/{path}" for path in written.values())
        self._manifest["tables"][table] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": retained
            | {key: [*retained.get(key, []), path] for key, path in written.items()},
        }


class Store:
    """A versioned output folder whose tables are updated only through atomic releases."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        # For each folder this instance wrote, the number of releases that have not referenced it.
        self._unused_for: dict[str, int] = {}

    def current(self) -> Snapshot:
        """Return a snapshot of the latest release."""
        return Snapshot(self.spark, self.root, self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    def unused_folders(self) -> list[str]:
        """List folders from earlier or interrupted runs that the latest release does not reference.

        They are safe to delete once no readers are using an earlier release.
        """
        manifest = self._latest_manifest()
        referenced = Snapshot(self.spark, self.root, manifest).all_folders()
        candidates = [
            f"{table}/{name}"
            for table in self._files.names("")
            for name in self._files.names(table)
            if (folder_match := _DATA_FOLDER.fullmatch(name))
            and int(folder_match["release"]) <= manifest["number"]
        ]
        leaf_folders = [
            f"{self.root}/{leaf}"
            for folder in candidates
            for leaf in _list_partition_folders(self._files, folder).values()
            or [folder]
        ]
        return [leaf for leaf in leaf_folders if leaf not in referenced]

    def remove_own_superseded(self, after_releases: int) -> None:
        """Delete folders this instance wrote once unreferenced for ``after_releases`` releases.

        Long-running jobs call this to keep superseded data from accumulating on disk.
        """
        for folder, release_count in [*self._unused_for.items()]:
            if release_count >= max(after_releases, 1):
                FileSystem(self.spark, folder).remove_root()
                del self._unused_for[folder]

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a ``Release`` and commit it atomically if the block exits without an error."""
        manifest = self._latest_manifest()
        manifest["number"] += 1
        release = Release(self.spark, self.root, manifest)
        yield release
        manifest_json = json.dumps(manifest, ensure_ascii=False, indent=1)
        self._files.create_text(_manifest_name(manifest["number"]), manifest_json)
        tracked = self._unused_for | dict.fromkeys(release.written, 0)
        referenced = release.all_folders()
        self._unused_for = {
            folder: 0 if folder in referenced else n + 1
            for folder, n in tracked.items()
        }

    def _latest_manifest(self) -> dict:
        # Release numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = 0, 1
        while step:
            if self._files.exists(_manifest_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return {"number": 0, "notes": {}, "tables": {}}
        return json.loads(self._files.read_text(_manifest_name(number)))


def open_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store at ``output_dir``, defaulting to a new one in the shared staging folder."""
    return Store(spark, output_dir or new_staging_path(spark, "output"))


def collect_partition_keys(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition keys. They are dates or buckets, so cardinality stays low."""
    return sorted(
        key for (key,) in df.select(partition_col.cast("string")).distinct().collect()
    )


def _parse_tier(folder: str) -> int:
    return int(_DATA_FOLDER.fullmatch(folder.split("/")[1])["tier"] or 0)


def _list_partition_folders(fs: FileSystem, folder: str) -> dict[str, str]:
    prefix = f"{_PARTITION}="
    names = [name for name in fs.names(folder) if name.startswith(prefix)]
    return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}


def _manifest_name(number: int) -> str:
    return f"_releases/{number}.json"
