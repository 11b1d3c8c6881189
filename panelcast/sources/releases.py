"""Atomic, versioned publishing of a job's output tables.

A job writes plain Parquet or CSV to new folders, then commits by creating ``releases/<number>.json``, a manifest of
each table's folders. Readers use the highest-numbered manifest, so a rerun supersedes the previous output, an
interrupted run has no effect, and no file is ever overwritten or deleted. All run folders live under
``<table>/_runs``, which Spark and other tools treat as hidden: reading ``<table>`` fails instead of mixing runs.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from posixpath import basename
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelcast.operators.changes import (
    PATCH_FIELDS,
    build_patch,
    compact_patches,
    replay_patches,
)
from panelcast.sources import files
from panelcast.sources.tasks import read_in_small_tasks

# Upserts are stored as patches. At this count they are compacted into one, without rewriting the base table.
MAX_PATCHES = 16
FILE_FORMATS = ("csv", "parquet")

# Preserve whitespace, quotes and line breaks. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# Spark also reads "" as null unless nullValue is overridden; a random sentinel will not collide with the data.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "nullValue": uuid4().hex, "mode": "FAILFAST"},
}


@dataclass
class _TableLocation:
    """A table's manifest entry. Paths are relative to its ``_runs`` folder."""

    folders: list[str]
    schema: dict | None = None
    file_format: str | None = None
    by: str | None = None
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)


class Release:
    """A snapshot of the latest tables published in a folder. It stays readable and unchanged after later releases.

    Pass a known release number as ``at_least`` to avoid listing all earlier manifests.
    """

    def __init__(self, spark: SparkSession, folder: str, at_least: int = 0):
        self.spark = spark
        self.folder = folder.rstrip("/")
        while at_least and files.is_file(spark, self._listing(at_least + 1)):
            at_least += 1
        manifest_path = (
            self._listing(at_least)
            if at_least
            else files.last_match(spark, f"{self.folder}/releases/*.json")
        )
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.number: int = manifest.get("number", 0)
        self.identity: str | None = manifest.get("identity")
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _TableLocation(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    @property
    def names(self) -> list[str]:
        """The table names in this release; empty if nothing has been published yet."""
        return list(self._tables)

    def has_upserts(self, name: str) -> bool:
        """Return whether a table has patches, which ``read`` applies but the files in ``locations`` do not include."""
        return bool(self._table(name).patches)

    def locations(self, name: str) -> list[str]:
        """Return a table's data folders for use by external tools. Compact the table first if it has upserts."""
        return [f"{self._runs(name)}/{folder}" for folder in self._table(name).folders]

    def read(
        self,
        name: str,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read a table with the schema it was written with.

        ``row_filter`` is applied before upserts are merged, so only matching rows are joined.
        """
        return self._patched(name, self._table(name).folders, row_filter)

    def _patched(
        self,
        name: str,
        folders: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        df = row_filter(self._scan(name, folders, schema, table.file_format))
        if table.patches:
            patch_df = self._patches(name)
            df = df.join(patch_df, table.key, "left_anti").unionByName(
                row_filter(replay_patches(patch_df, table.key))
            )
        return df.selectExpr(*schema.names)

    def _patches(self, name: str) -> DataFrame:
        table = self._table(name)
        schema = StructType([*StructType.fromJson(table.schema), *PATCH_FIELDS])
        return self._scan(name, table.patches, schema, "parquet")

    def _runs(self, name: str) -> str:
        return f"{self.folder}/{name}/_runs"

    def _listing(self, number: int) -> str:
        return f"{self.folder}/releases/{number:08d}.json"

    def _table(self, name: str) -> _TableLocation:
        if name not in self._tables:
            raise FileNotFoundError(
                f"no finished run has published {name} in {self.folder}"
            )
        return self._tables[name]

    def _scan(
        self, name: str, folders: Sequence[str], schema: StructType, file_format: str
    ) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(col.dataType).alias(col.name) for col in schema)
            )
        base_path = self._runs(name)
        paths = [f"{base_path}/{folder}" for folder in folders]
        options = {"basePath": base_path, **_READ_OPTIONS[file_format]}
        df = read_in_small_tasks(
            self.spark,
            lambda reader: reader.load(paths, file_format, schema, **options),
        )
        return df.drop("run")


class DraftRelease(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(
        self, spark: SparkSession, folder: str, carry_over: bool, at_least: int = 0
    ):
        super().__init__(spark, folder, at_least)
        self.number += 1
        self.identity = uuid4().hex
        if not carry_over:
            self.notes, self._tables = {}, {}

    def write(
        self,
        name: str,
        rows: DataFrame,
        by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Create or replace a table, optionally partitioned by the column ``by``."""
        folders = self._save(name, rows, by, file_format)
        self._tables[name] = _TableLocation(
            folders, rows.schema.toNullable().jsonValue(), file_format, by
        )

    def append(self, name: str, rows: DataFrame, by: str | None = None) -> None:
        """Append rows to a Parquet table. The first write determines its partitioning."""
        if table := self._tables.get(name):
            table.folders += self._save(name, rows, table.by, table.file_format)
        else:
            self.write(name, rows, by)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Replace or add only the partitions present in ``rows``, as in a dynamic partition overwrite."""
        table = self._table(name)
        new_folders = self._save(name, rows, table.by, table.file_format)
        new_partitions = {basename(folder) for folder in new_folders}
        table.folders = [
            folder for folder in table.folders if basename(folder) not in new_partitions
        ] + new_folders

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by ``key``, after deleting existing rows whose key is in ``clear``.

        Only changed rows are written, so the cost scales with the size of the change rather than the table.
        """
        if name not in self._tables:
            self.write(name, rows)
            return
        table = self._tables[name]
        table.key = list(key)
        table.patches += self._save(
            name, build_patch(rows, clear, len(table.patches)), None, "parquet"
        )
        if len(table.patches) >= MAX_PATCHES:
            table.patches = self._save(
                name, compact_patches(self._patches(name), key), None, "parquet"
            )

    def compact(self, name: str) -> None:
        """Rewrite partitions affected by upserts or fragmented by appends; an unpartitioned table is one partition.

        Run this between micro-batches rather than inside one. Non-table artifacts are left unchanged.
        """
        table = self._table(name)
        if table.by is None:
            if table.patches or len(table.folders) > 1:
                self.write(name, self.read(name), file_format=table.file_format)
            return
        partition_by_folder = {
            folder: unquote(folder.rpartition("=")[2]) for folder in table.folders
        }
        dirty_partitions = {
            value
            for value, count in Counter(partition_by_folder.values()).items()
            if count > 1
        }
        if table.patches:
            patch_df = self._patches(name)
            base_df = self._scan(
                name,
                table.folders,
                StructType.fromJson(table.schema),
                table.file_format,
            )
            changed_df = base_df.join(patch_df, table.key, "left_semi").unionByName(
                replay_patches(patch_df, table.key)
            )
            partition_expr = f"coalesce(nullif(string({table.by}), ''), '__HIVE_DEFAULT_PARTITION__')"
            dirty_partitions |= {
                value
                for (value,) in changed_df.selectExpr(partition_expr)
                .distinct()
                .collect()
            }
        if dirty_partitions:
            compacted_df = self._patched(
                name,
                [
                    folder
                    for folder in partition_by_folder
                    if partition_by_folder[folder] in dirty_partitions
                ],
                lambda rows: rows,
            )
            unchanged_folders = [
                folder
                for folder in partition_by_folder
                if partition_by_folder[folder] not in dirty_partitions
            ]
            table.folders = unchanged_folders + self._save(
                name, compacted_df, table.by, table.file_format
            )
        table.patches = []

    def new_folder(self, name: str) -> str:
        """Return a new folder path for a non-table artifact, such as a model, to be published with the tables."""
        self._tables[name] = _TableLocation([self._folder_name()])
        return self.locations(name)[0]

    def _folder_name(self) -> str:
        return f"run={self.number:08d}_{uuid4().hex[:12]}"

    def _save(
        self, name: str, rows: DataFrame, by: str | None, file_format: str
    ) -> list[str]:
        run_folder = self._folder_name()
        path = f"{self._runs(name)}/{run_folder}"
        rows.write.save(
            path, file_format, partitionBy=by, **_WRITE_OPTIONS[file_format]
        )
        if by is None:
            return [run_folder]
        return [
            f"{run_folder}/{entry}"
            for entry in files.list_names(self.spark, path)
            if entry.startswith(f"{by}=")
        ]

    def commit(self) -> None:
        """Publish this release by writing its manifest. Fails if another run has committed since this draft began."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {
            "number": self.number,
            "identity": self.identity,
            "notes": self.notes,
            "tables": tables,
        }
        files.create_text_atomically(
            self.spark, self._listing(self.number), json.dumps(manifest, indent=1)
        )


@contextmanager
def publish(
    spark: SparkSession, folder: str, carry_over: bool = False
) -> Iterator[DraftRelease]:
    """Yield a draft of the folder's next release and commit it if the block exits without an error.

    The draft starts empty, or inherits the current release's tables and notes if ``carry_over`` is set.
    """
    draft = DraftRelease(spark, folder, carry_over)
    yield draft
    draft.commit()
