"""Table sink and reader: layer tables (``layer.table``) stored under one root folder.

Every full write goes to a new folder, a version of the table. Once all its data is there, one small
file is put beside them, and from then on readers take this version. So a write that stops halfway
leaves the old table readable, nobody sees a mixture, and earlier versions can still be read. All of
this lives in files: a later process opens the same tables from the root alone.

A store leaves the session's catalog as it is, unless it was opened with ``catalog=True``; then each
written table is also a view of that name, for SQL users.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The file that makes a version readable; it holds the schema and the partition columns.
COMMIT_FILE = "_table.json"

# Up to this many shuffle partitions, Spark writes rows straight to files and keeps none in memory for sorting.
DIRECT_SHUFFLE_PARTITIONS = 200


def spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The same rows in tasks of even size, rows with equal ``by`` close together.

    Adaptive execution splits hot values and merges small ones. A step that holds its task's rows, such as the
    sort before a partitioned write, then needs the same memory however much one scan task reads.
    """
    parts = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), DIRECT_SHUFFLE_PARTITIONS)
    return df.hint("rebalance", parts, *by)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared ``spark.checkpoint.dir``, which every executor can reach.

    A run never falls back to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return base.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """A fresh folder for one run, under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/strata-run-{stamp}-{uuid.uuid4().hex[:8]}"


def kept_root(spark: SparkSession, inputs: Sequence[str], purpose: str) -> str:
    """The folder for tables that are derived once from the present content of the ``inputs``.

    The name follows from the inputs' files (path, size, time of change), so a later run finds the
    tables again, and changed inputs get a folder of their own.
    """
    seen = hashlib.sha256(purpose.encode())
    for table in sorted(inputs):
        path = spark._jvm.org.apache.hadoop.fs.Path(table)
        for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path):
            seen.update(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}\n".encode())
    return f"{shared_folder(spark)}/strata-{purpose}-{seen.hexdigest()[:16]}"


class TableStore:
    """Writes and reads layer tables under ``root`` in the file format ``fmt``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", catalog: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.catalog = catalog
        self._scratch: set[str] = set()

    def _path(self, text: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _folders(self, name: str) -> list[str]:
        """Version folders of a table, oldest first, unfinished ones included."""
        files, path = self._path(f"{self.root}/" + "/".join(name.split(".")))
        return sorted(f.getPath().toString() for f in files.listStatus(path)) if files.exists(path) else []

    def versions(self, name: str) -> list[str]:
        """Folders of the table's finished versions, oldest first."""
        return [folder for folder in self._folders(name) if self._finished(folder)]

    def _finished(self, folder: str) -> bool:
        files, path = self._path(f"{folder}/{COMMIT_FILE}")
        return files.exists(path)

    def exists(self, name: str) -> bool:
        """Whether ``name`` is stored under this root, by this process or an earlier one."""
        return any(self._finished(folder) for folder in reversed(self._folders(name)))

    def location(self, name: str, version: str | None = None) -> str:
        """Folder of the version that readers get: the last finished one, or the last one so labelled."""
        for folder in reversed(self._folders(name)):
            if version in (None, folder.rsplit("/", 1)[-1].split("-")[1]) and self._finished(folder):
                return folder
        raise LookupError(f"no stored table {name}" + (f" of version {version}" if version else "") + f" in {self.root}")

    def new_version(self, name: str, label: str = "write") -> str:
        """A folder for a new version. Nobody reads it before :meth:`commit`."""
        if not label.isidentifier():
            raise ValueError(f"a version label is a plain word, not {label!r}")
        last = self._folders(name)[-1:]
        number = int(last[0].rsplit("/", 1)[-1].split("-")[0]) + 1 if last else 1
        return f"{self.root}/" + "/".join(name.split(".")) + f"/{number:08d}-{label}-{uuid.uuid4().hex[:8]}"

    def commit(self, name: str, folder: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Switch readers to a version whose data is complete."""
        text = json.dumps({"schema": json.loads(schema.json()), "partition_by": list(partition_by)})
        files, target = self._path(f"{folder}/{COMMIT_FILE}")
        _, draft = self._path(f"{folder}/_draft-{uuid.uuid4().hex[:8]}")
        stream = files.create(draft, False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if not files.rename(draft, target):
            raise OSError(f"could not finish {folder}")
        if self.catalog:
            self._publish(name)

    def _details(self, folder: str) -> tuple[T.StructType, list[str]]:
        files, path = self._path(f"{folder}/{COMMIT_FILE}")
        stream = files.open(path)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        details = json.loads(text)
        return T.StructType.fromJson(details["schema"]), details["partition_by"]

    def _publish(self, name: str) -> None:
        """Point the catalog's view ``name`` at the current version, in one step."""
        folder = self.location(name)
        schema, partition_by = self._details(folder)
        columns = ", ".join(f"`{c}`" for c in schema.names)
        source = f"{self.fmt}.`{folder}`"
        if partition_by and self.read(name).isEmpty():  # a partitioned table without rows has no file to look at
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
            source = "(SELECT 1) WHERE false"
        if "." in name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {source}")

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), label: str = "write") -> DataFrame:
        """Replace the table's data and schema with ``df``; return the stored table.

        ``label`` names the version, for readers who come back to it later.
        """
        folder = self.new_version(name, label)
        self._save(df, folder, partition_by, "errorifexists")
        self.commit(name, folder, df.schema, partition_by)
        return self.read(name)

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str], mode: str) -> None:
        if partition_by:
            df = spread(df, partition_by)
        writer = df.write.format(self.fmt).mode(mode).option("partitionOverwriteMode", "dynamic")
        (writer.partitionBy(*partition_by) if partition_by else writer).save(folder)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Add rows to the current version, creating the table on first use."""
        if not self.exists(name):
            self.write(df, name, partition_by=partition_by)
            return
        folder = self.location(name)
        schema, parts = self._details(folder)
        self._save(df.select(*schema.names), folder, parts, "append")

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Overwrite only the partitions present in ``df``, in the current version."""
        folder = self.location(name)
        schema, parts = self._details(folder)
        self._save(df.select(*schema.names), folder, parts, "overwrite")

    def empty_partition(self, name: str, values: Mapping[str, object]) -> None:
        """Leave no row in one partition of the current version: ``values`` names it, by partition column."""
        folder = self.location(name)
        schema, parts = self._details(folder)
        part_name = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        place = "/".join(part_name(p, None if values[p] is None else str(values[p])) for p in parts)
        rest = T.StructType([f for f in schema.fields if f.name not in parts])
        self.spark.createDataFrame([], rest).write.format(self.fmt).mode("overwrite").save(f"{folder}/{place}")

    def read(self, name: str, columns: Sequence[str] | None = None, version: str | None = None) -> DataFrame:
        """The stored table with its columns in written order, or just ``columns``."""
        folder = self.location(name, version)
        schema, _ = self._details(folder)
        return self.spark.read.format(self.fmt).schema(schema).load(folder).select(*(columns or schema.names))

    def scratch_path(self, name: str) -> str:
        """A fresh folder under the run root for intermediate files; this store may remove it."""
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        self._scratch.add(path)
        return path

    def remove_scratch(self, path: str) -> None:
        """Delete a folder made by :meth:`scratch_path` in this run (never any other path)."""
        if path not in self._scratch:
            raise ValueError(f"{path} was not made by this run")
        files, hpath = self._path(path)
        files.delete(hpath, True)
        self._scratch.discard(path)

    def snapshot(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as a plain table under the root and read it back (cuts lineage)."""
        path = f"{self.root}/_snapshots/{name}-{uuid.uuid4().hex[:8]}"
        df.write.format("parquet").mode("overwrite").save(path)
        return self.spark.read.format("parquet").schema(df.schema).load(path)


def run_timestamp() -> F.Column:
    """A single audit timestamp for a whole run: the instant the plan is built, as a literal."""
    return F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
