"""Versioned storage for tables and reports, with atomic commits.

A commit writes new Parquet directories, then a single manifest listing each table's directories
and files. Readers use the latest manifest, so they never see partial output from an interrupted
job and every read is a plain scan. Files are never overwritten or deleted. A store supports only
one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.sources.files import Location
from jobloom.sources.schemas import STORED_TABLES, Table
from jobloom.sources.scratch import COMPRESSION, scratch_dir
from jobloom.sources.selection import bloom_prefilter, select_by_keys
from jobloom.sources.tables import (
    conform_to_schema,
    list_input_files,
    read_table,
    scan,
    table_paths,
)

# Directory name suffixes by content: a full table, appended rows, upserted rows, or unchanged
# rows rewritten because other rows in the same file changed (copy-on-write).
WHOLE = "whole"
ADDED = "added"
CHANGED = "changed"
MOVED = "moved"

Changes = Mapping[Table, DataFrame]
# A report that is expensive to plan can be a callable, which runs concurrently with other writes.
Report = DataFrame | Callable[[], DataFrame]


class Store:
    """A versioned table store under ``root``, initialized from the stored tables in ``data_dir``.

    The files in those tables at the first commit are read in place and never modified. If
    ``root`` is omitted, the store uses a new directory in the shared scratch space, so a job can
    be dry-run without affecting existing data.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._root = root
        self._manifest = {"version": 0, "tables": {}, "reports": {}, "batches": {}}
        if root:
            self.refresh()

    @cached_property
    def root(self) -> str:
        return str(self._root or scratch_dir(self.spark, "store")).rstrip("/")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        if self.version and not self._manifest_file(self.version + 1).exists():
            return
        names = Location(self.spark, f"{self.root}/manifests").children()
        if versions := [int(name[:-5]) for name in names if name.endswith(".json")]:
            self._manifest = self._manifest_of(max(versions))

    def feed(self, table: Table) -> DataFrame:
        """Read an input table from the data directory."""
        return read_table(self.spark, self.data_dir, table)

    def has(self, table: Table) -> bool:
        return bool(self._paths(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version. Later commits do not affect the returned DataFrame."""
        return scan(self.spark, table.schema, self._paths(table))

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``. Only key columns are read from files with no match."""
        if not self.has(table):
            return self.read(table)
        files = select_by_keys(self.read(table), keys).files()
        candidates = bloom_prefilter(
            scan(self.spark, table.schema, files.some + files.all), keys
        )
        return candidates.join(keys, keys.columns, "left_semi").select(table.columns)

    def report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        metadata = self._manifest["reports"][name]
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.schema(schema).parquet(metadata["path"])

    def last_batch(self, stream: str) -> int:
        """Return the stream's last committed batch ID, or -1 if there is none."""
        return self._manifest["batches"].get(stream, -1)

    def sort_files(
        self, table: Table, files: Sequence[str]
    ) -> tuple[list[str], list[str]]:
        """Split ``files`` into those in any store version and those that only arrived as a feed.

        Files from interrupted commits are excluded from both lists.
        """
        prefix = f"{Location(self.spark, self.root).absolute()}/{table.name}/"
        commit_ids = {
            f: f.split("/")[-2].rpartition("-")[0]
            for f in files
            if f.startswith(prefix)
        }
        versions = {
            int(commit_id.partition("-")[0]) for commit_id in commit_ids.values()
        }
        completed = {
            self._manifest_of(v)["commit"] for v in versions if v <= self.version
        }
        seed_files = set(
            self._manifest_of(1)["origin"]
            if self.version
            else list_input_files(self.read(table))
        )
        stored = [
            file
            for file in files
            if file in seed_files or commit_ids.get(file) in completed
        ]
        return stored, [
            file for file in files if file not in seed_files and file not in commit_ids
        ]

    def commit(
        self,
        *,
        replace: Changes | None = None,
        append: Changes | None = None,
        upsert: Changes | None = None,
        delete: Changes | None = None,
        tables_of: "Store | None" = None,
        reports: Mapping[str, Report] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> dict[Table, str]:
        """Write the changes and publish them atomically as the next version.

        ``upsert`` takes one row per key and replaces or inserts whole rows. ``delete`` takes keys.
        Both rewrite only the files containing a matching key. Each table supports at most one of
        ``upsert``, ``delete`` or ``replace``, followed by an optional ``append`` whose keys must
        not exist at that point. ``tables_of`` references another store's three stored tables
        without copying them. ``batch`` records the stream and batch ID that produced the changes.
        Returns the output directory of the appended rows for each table.
        """
        manifest = copy.deepcopy(self._manifest)
        version = manifest["version"] = self.version + 1
        commit_id = manifest["commit"] = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        root = Location(self.spark, self.root).absolute()
        paths, append_dirs = manifest["tables"], {}
        for table in STORED_TABLES:
            paths[table.name] = (tables_of or self)._pinned(
                table, f"{root}/{table.name}/{commit_id}"
            )
        manifest["origin"] = (
            []
            if self.version
            else [p for path_list in paths.values() for p in path_list]
        )

        def write_rows(table: Table, df: DataFrame, change_type: str) -> None:
            output_dir = f"{root}/{table.name}/{commit_id}-{change_type}"
            conform_to_schema(df, table).write.parquet(
                output_dir, compression=COMPRESSION
            )
            if change_type == ADDED:
                append_dirs[table] = output_dir
            elif change_type == CHANGED and paths.get(table.name):
                delete_rows(table, scan(self.spark, table.schema, [output_dir]))
                paths[table.name].append(output_dir)
            else:
                paths[table.name] = [output_dir]

        def delete_rows(table: Table, df: DataFrame) -> None:
            if not paths[table.name]:
                return
            target = scan(self.spark, table.schema, paths[table.name])
            to_delete = select_by_keys(target, df.select(*table.key))
            files = to_delete.files()
            paths[table.name] = files.none
            if files.some:
                output_dir = f"{root}/{table.name}/{commit_id}-{MOVED}"
                retained = to_delete.within(
                    scan(self.spark, table.schema, files.some)
                ).others()
                conform_to_schema(retained, table).write.parquet(
                    output_dir, compression=COMPRESSION
                )
                paths[table.name].append(output_dir)

        def write_report(name: str, report: Report) -> None:
            report = report() if callable(report) else report
            output_dir = f"{root}/reports/{name}/{commit_id}"
            report.write.parquet(output_dir, compression=COMPRESSION)
            manifest["reports"][name] = {
                "path": output_dir,
                "schema": report.schema.jsonValue(),
            }

        if batch:
            manifest["batches"].update([batch])
        writes = [partial(delete_rows, *item) for item in (delete or {}).items()]
        writes += [partial(write_report, *item) for item in (reports or {}).items()]
        for change_type, changes in {
            WHOLE: replace,
            ADDED: append,
            CHANGED: upsert,
        }.items():
            writes += [
                partial(write_rows, *item, change_type)
                for item in (changes or {}).items()
            ]
        run_together(self.spark, writes)
        for table, output_dir in append_dirs.items():
            paths.setdefault(table.name, []).append(output_dir)
        self._manifest_file(version).create_text(json.dumps(manifest, indent=1))
        self._manifest = manifest
        return append_dirs

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/manifests/{version:08d}.json")

    def _manifest_of(self, version: int) -> dict:
        return json.loads(self._manifest_file(version).read_text())

    def _paths(self, table: Table) -> list[str]:
        if self.version or table not in STORED_TABLES:
            return list(self._manifest["tables"].get(table.name, ()))
        return table_paths(self.spark, self.data_dir, table)

    def _pinned(self, table: Table, copy_prefix: str) -> list[str]:
        """Return the table's paths, pinned to exclude files added to the data directory later."""
        paths = self._paths(table)
        if self.version or not paths or not Location(self.spark, paths[0]).is_folder():
            return paths
        files = list_input_files(self.read(table))
        if not any("=" in file.removeprefix(paths[0]) for file in files):
            return files
        # Copy the table, since reading individual files would drop Hive-style partition columns.
        self.read(table).select(table.columns).write.parquet(f"{copy_prefix}-origin")
        return [f"{copy_prefix}-origin"]


def run_together(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """Run independent Spark jobs concurrently and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
