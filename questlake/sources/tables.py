"""Layered lakehouse tables: versioned full and partial overwrites, reads by name, SQL catalog.

Each write of a table puts its files into a new run folder
``<root>/<layer>/<table>/<run>`` and then adds one small file to the table's
version log, ``<root>/<layer>/<table>/_versions``.  The log alone decides what
a table holds: a write that fails or stops leaves no trace in it, so readers
see either the old or the new contents, and tables outlive a catalog that is
lost with its session.  Folders are never changed once written, so every
version stays readable, and going back to one copies nothing.

A table may consist of parts, one folder for each value of a column.  A write
can then replace some parts and take over the others as they are.

Several tables can be published together: their entries in the logs count
only once a file that they all name exists.

Column changes are rejected before anything is written.  One writer at a time
is assumed for each table.  Layers are also catalog databases, where the
current version of each table can be queried by SQL.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questlake.sources import fs

LAYERS = ("bronze", "silver", "gold")

#: Column that names a row's part in folders and in the catalog.
PART = "_part"


def part_name(value) -> str:
    """Name of the part that holds the rows with this value."""
    return "null" if value is None else str(value)


class SchemaChangeError(ValueError):
    """An overwrite would add, drop or retype a column of an existing table."""


class UnknownVersionError(LookupError):
    """The table has no such version, or it was given up."""


@dataclass(frozen=True)
class Version:
    """An entry of a table's version log.

    ``parts`` gives the folder of each part (of the whole table: the part ``""``).  Versions
    below ``oldest`` were given up.  The version counts only if the file ``together`` exists, if named.
    """

    number: int
    written_at: str
    parts: dict[str, str]
    columns: dict
    oldest: int = 1
    together: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


@dataclass(frozen=True)
class Written:
    """A finished write that isn't published yet."""

    layer: str
    name: str
    parts: dict[str, str]
    schema: StructType


class TableStore:
    """Tables of the three layers under one root folder.

    ``namespace`` prefixes the catalog database names, so several
    independent lakehouses can share one catalog (``""`` gives plain
    ``bronze``, ``silver`` and ``gold``).
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.fmt = fmt
        self.created: list[str] = []

    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}".lower()

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name.lower()}"

    def create_databases(self, layers=LAYERS) -> None:
        """Create the layer databases if absent, each located under the root."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{self.root}/{layer}'")

    # --- versions --------------------------------------------------------------

    def _log(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name.lower()}/_versions"

    def _entries(self, layer: str, name: str):
        """Entries of the version log that count, latest first."""
        log = self._log(layer, name)
        for entry in reversed(fs.names(self.spark, log)):
            version = Version(**json.loads(fs.read_text(self.spark, f"{log}/{entry}")))
            if version.together is None or fs.exists(self.spark, version.together):
                yield version

    def current(self, layer: str, name: str) -> Version | None:
        """The latest version, or None if the table was never written."""
        return next(self._entries(layer, name), None)

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def versions(self, layer: str, name: str) -> list[Version]:
        """All readable versions with their write times (UTC), in order."""
        entries = list(self._entries(layer, name))
        return [v for v in reversed(entries) if v.number >= entries[0].oldest]

    def _rows(self, version: Version) -> DataFrame:
        schema = version.schema
        if not version.parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load(list(version.parts.values()))

    def read(self, layer: str, name: str, version: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """A table by layer and name (any letter case): as it is, or as a version left it.

        ``parts`` limits reading to the folders of these parts.
        """
        if version is None:
            found = self.current(layer, name)
        else:
            found = next((v for v in self.versions(layer, name) if v.number == version), None)
        if found is None:
            raise UnknownVersionError(f"{layer}.{name}: " + ("no such table" if version is None else f"no version {version}"))
        if parts is not None:
            found = Version(**asdict(found) | {"parts": {p: path for p, path in found.parts.items() if p in set(parts)}})
        return self._rows(found)

    # --- writes ----------------------------------------------------------------

    def write(self, layer: str, name: str, df: DataFrame, part_by: str | Column | None = None, replaced: list | None = None) -> Written:
        """Write the rows of a table's next version, without publishing it.

        With ``part_by``, a column or expression of dates or whole numbers, each of its values is a part of its own.
        ``replaced`` lists the values whose parts the rows of ``df`` replace; a part that gets no
        rows disappears, and all others stay as they are.  Without it, all parts are replaced.
        A large part is dealt out to several tasks.
        """
        old = self.current(layer, name)
        if old and [(f.name, f.dataType) for f in old.schema] != [(f.name, f.dataType) for f in df.schema]:
            raise SchemaChangeError(f"{layer}.{name}: columns would change from "
                                    f"{old.schema.simpleString()} to {df.schema.simpleString()}")
        path = f"{self.root}/{layer}/{name.lower()}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        self.created.append(path)
        if part_by is None:
            df.write.format(self.fmt).option("compression", "zstd").mode("errorifexists").save(path)
            return Written(layer, name, {"": path}, df.schema)
        named = df.withColumn(PART, F.coalesce((F.col(part_by) if isinstance(part_by, str) else part_by).cast("string"), F.lit("null")))
        named.hint("rebalance", PART).write.format(self.fmt).option("compression", "zstd").mode("errorifexists").partitionBy(PART).save(path)
        parts = {folder.removeprefix(f"{PART}="): f"{path}/{folder}" for folder in fs.names(self.spark, path, hidden=(".", "_SUCCESS"))}
        if old and replaced is not None:
            gone = set(map(part_name, replaced))
            parts = {p: at for p, at in old.parts.items() if p not in gone} | parts
        return Written(layer, name, parts, df.schema)

    def written_rows(self, written: Written, values: list) -> DataFrame:
        """Rows of a write that needn't be published yet, of the parts of these values only."""
        names = set(map(part_name, values))
        paths = [path for part, path in written.parts.items() if part in names]
        return self.spark.read.format(self.fmt).schema(written.schema).load(paths) if paths else self.spark.createDataFrame([], written.schema)

    def publish(self, *written: Written, oldest: int | None = None) -> None:
        """Make finished writes the current versions of their tables, all in one step."""
        together = f"{self.root}/_published/{uuid.uuid4().hex}" if len(written) > 1 else None
        for w in written:
            entries = fs.names(self.spark, self._log(w.layer, w.name))
            number = int(entries[-1].removesuffix(".json")) + 1 if entries else 1
            old = self.current(w.layer, w.name)
            version = Version(number, dt.datetime.now(dt.timezone.utc).isoformat(), w.parts, w.schema.jsonValue(),
                              number if oldest == -1 else old.oldest if old else 1, together)
            fs.write_new_text(self.spark, f"{self._log(w.layer, w.name)}/{number:09d}.json", json.dumps(asdict(version)))
        if together:
            fs.write_new_text(self.spark, together, "")
        for w in written:
            self._register(w)

    def overwrite(self, layer: str, name: str, df: DataFrame, part_by: str | Column | None = None, replaced: list | None = None) -> DataFrame:
        """Create or fully replace a table, or some of its parts; returns the table as now stored."""
        self.publish(self.write(layer, name, df, part_by, replaced))
        return self.read(layer, name)

    def restore(self, layer: str, name: str, version: int) -> DataFrame:
        """Make an earlier version current again, as a new version that shares its files."""
        self.read(layer, name, version)
        old = next(v for v in self.versions(layer, name) if v.number == version)
        self.publish(Written(layer, name, old.parts, old.schema))
        return self.read(layer, name)

    def replace_for_good(self, layer: str, name: str, df: DataFrame) -> list[str]:
        """Replace a table and give up all its earlier versions.

        Run folders that this store wrote are removed.  Returns the folders of older runs, which
        hold earlier versions still and are to be removed by whoever is in charge of them.
        """
        self.publish(self.write(layer, name, df), oldest=-1)
        return self.give_up_unused(layer, name)

    def give_up_unused(self, layer: str, name: str) -> list[str]:
        """Remove this store's run folders that no readable version uses; returns the unused ones of other runs."""
        used = {path for v in self.versions(layer, name) for path in v.parts.values()}
        folder, left = f"{self.root}/{layer}/{name.lower()}", []
        for run in fs.names(self.spark, folder):
            path = f"{folder}/{run}"
            if any(u == path or u.startswith(path + "/") for u in used):
                continue
            if path in self.created:
                fs.delete_tree(self.spark, path)
            else:
                left.append(path)
        return left

    def compact(self, layer: str, name: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
        """Rewrite a table into files near ``target_bytes`` without changing its rows.

        The result is a new version; readers of the small files can finish.
        """
        total = sum(size for path in self.current(layer, name).parts.values() for _, size in fs.list_files(self.spark, path))
        return self.overwrite(layer, name, self.read(layer, name).repartition(max(1, -(-total // target_bytes))))

    # --- SQL catalog -------------------------------------------------------------

    def _register(self, written: Written) -> None:
        """Point the catalog's table to the folders of its current version."""
        self.create_databases([written.layer])
        table, whole = self.qualified(written.layer, written.name), written.parts.get("")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema)
        if self.spark.catalog.tableExists(table):
            if whole and self.spark.table(table).schema == written.schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{whole}'")
                self.spark.catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")  # an external table: only its entry goes
        if whole:
            self.spark.sql(f"CREATE TABLE {table} ({cols}) USING {self.fmt} LOCATION '{whole}'")
            return
        self.spark.sql(f"CREATE TABLE {table} ({cols}, `{PART}` string) USING {self.fmt} PARTITIONED BY (`{PART}`) "
                       f"LOCATION '{self.root}/{written.layer}/{written.name.lower()}/_parts'")
        if written.parts:
            self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"PARTITION (`{PART}`='{p}') LOCATION '{path}'" for p, path in written.parts.items()))

    def register(self, layer: str, name: str) -> None:
        """Make a table known to a catalog that has lost it."""
        current = self.current(layer, name)
        self._register(Written(layer, name, current.parts, current.schema))

    def table_counts(self, layers=LAYERS) -> DataFrame:
        """One row per table of the layers: database (layer), table name and row count, via SQL."""
        parts = []
        for layer in layers:
            db = self.database(layer)
            if not self.spark.catalog.databaseExists(db):
                continue
            for t in self.spark.catalog.listTables(db):
                parts.append(f"SELECT '{layer}' AS database, '{t.name.lower()}' AS table_name, "
                             f"count(*) AS row_count FROM {db}.{t.name}")
        return self.spark.sql(" UNION ALL ".join(parts))
