"""Warehouse folders: Parquet tables under one root in shared storage.

A table is either *versioned* (each write of the whole table lands in a new
folder ``<root>/<table>/v=<n>``, and readers take the highest complete version)
or *appended* (``<root>/<table>/g=<n>`` grows by Spark's append commits,
partitioned by a date column; emptying the table starts generation n + 1). Writing a new version instead of overwriting in
place means a job can read a table and write its successor in one plan, and a
failed write never damages the version that readers see.

A versioned table can also take small batches of changes beside its version
(``<root>/<table>/changes-to=<n>``). Readers merge them in; once they have grown
to a share of the table, a new version takes them up.

The root lives in the folder the cluster names in ``spark.checkpoint.dir``;
that setting is read from the session, never invented here.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gamepulse import schemas
from gamepulse.operators.posts import upsert_posts

# Tables that grow by appends; all others are replaced by new versions.
APPENDED_TABLES = {"stg_twitch", "fact_twitch_snapshots"}
# How changes kept beside a table are merged into it, as (table or None, changes) -> table. Merging rows twice must change nothing.
MERGES = {"stg_reddit": upsert_posts}
# Changes above this share of a table's bytes are taken up. Each row is then rewritten about 1 / share times at most while the table doubles.
CHANGES_SHARE = 0.25


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Where none is set, a folder below the SQL warehouse serves; on a cluster
    that folder must not be a local one, which other machines would not see.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    system = path.getFileSystem(context._jsc.hadoopConfiguration())
    if system.getScheme() == "file" and not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set and the warehouse is local; point it at a shared folder")
    return str(system.makeQualified(path).toString())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the configured shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it, read back.

    Cuts the lineage of an intermediate that is read more than once: a lost
    executor costs no recomputation beyond the stages that read the files.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/gamepulse/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where))


def publish(spark: SparkSession, path: str, save: Callable[[str], None]) -> None:
    """Have ``save`` write a new folder and give it the name ``path`` once complete; an existing ``path`` stays."""
    if path_exists(spark, path):
        return
    draft = f"{path}-{uuid.uuid4().hex[:12]}"
    save(draft)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source = hadoop.Path(draft)
    source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, hadoop.Path(path))


class Warehouse:
    """Versioned and appended Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """A new, empty warehouse in the shared folder, for one self-contained run."""
        ensure_checkpoint_dir(spark)
        root = f"{shared_dir(spark)}/gamepulse/{label}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root)

    # ------------------------------------------------------------ file system
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _numbered(self, table: str, prefix: str) -> list[int]:
        base = f"{self.root}/{table}"
        if not self._exists(base):
            return []
        found = []
        for status in self._fs.listStatus(self._Path(base)):
            name = status.getPath().getName()
            if name.startswith(prefix) and self._exists(f"{base}/{name}/_SUCCESS"):
                found.append(int(name[len(prefix):]))
        return sorted(found)

    def _versions(self, table: str) -> list[int]:
        return self._numbered(table, "v=")

    def _generations(self, table: str) -> list[int]:
        return self._numbered(table, "g=")

    def _current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        if versions:
            return f"{self.root}/{table}/v={versions[-1]}"
        gens = self._generations(table)
        if gens:
            return f"{self.root}/{table}/g={gens[-1]}"
        return None

    def _changes_path(self, table: str) -> str:
        return f"{self.root}/{table}/changes-to={max(self._versions(table), default=0)}"

    def _bytes(self, path: str | None) -> int:
        return self._fs.getContentSummary(self._Path(path)).getLength() if path and self._exists(path) else 0

    def exists(self, table: str) -> bool:
        return self._current_path(table) is not None

    # ------------------------------------------------------------ read / write
    def schema_of(self, table: str) -> StructType:
        return schemas.WAREHOUSE_TABLES[table]

    def empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Current contents; an empty frame with the declared schema when absent."""
        path = self._current_path(table)
        if table in MERGES and self._exists(f"{self._changes_path(table)}/_SUCCESS"):
            changes = self.spark.read.parquet(self._changes_path(table))
            return MERGES[table](self.spark.read.parquet(path) if path else None, changes)
        if path is not None:
            return self.spark.read.parquet(path)
        schema = schema or schemas.WAREHOUSE_TABLES.get(table)
        if schema is None:
            raise KeyError(f"table {table} does not exist and has no schema")
        return self.empty(schema)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it, read back."""
        versions = self._versions(table)
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.root}/{table}/v={nxt}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def merge(self, table: str, rows: DataFrame) -> None:
        """Merge ``rows`` into ``table`` (one of ``MERGES``), writing little more than the rows themselves.

        A batch that is given again after a failure changes nothing.
        """
        changes = self._changes_path(table)
        rows.write.mode("append").parquet(changes)
        if self._bytes(changes) > CHANGES_SHARE * self._bytes(self._current_path(table)):
            self.write(table, self.read(table))

    def append(self, table: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Append rows to the current generation of ``table`` and return the whole table."""
        gens = self._generations(table)
        path = f"{self.root}/{table}/g={gens[-1] if gens else 1}"
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        # The schema is given, as a partitioned write without rows leaves no file to take it from.
        return self.spark.read.schema(df.schema).parquet(path)

    def create(self, table: str) -> None:
        """Create ``table`` empty with its declared schema, if it does not exist."""
        if self.exists(table):
            return
        if table in APPENDED_TABLES:
            self.empty(self.schema_of(table)).write.parquet(f"{self.root}/{table}/g=1")
        else:
            self.write(table, self.empty(self.schema_of(table)))

    def truncate(self, table: str) -> bool:
        """Empty ``table`` in place, keeping its schema; False when it does not exist."""
        if self._versions(table):
            self.write(table, self.empty(self.read(table).schema))
            return True
        gens = self._generations(table)
        if gens:
            schema = self.read(table).schema
            self.empty(schema).write.parquet(f"{self.root}/{table}/g={gens[-1] + 1}")
            return True
        return False

    def list_tables(self) -> list[str]:
        if not self._exists(self.root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(self.root))]
        return sorted(n for n in names if self.exists(n))
