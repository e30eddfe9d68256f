"""What every corpus operator shares: its view of the documents, and Arrow tasks over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators.util import checked_broadcast
from gamepulse.sources.warehouse import stored

# Rows handled together inside a task; keeps very long texts from piling up in one worker.
SLICE_BYTES = 4 * 1024 * 1024


_held: dict[tuple, object] = {}


def held(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` gives, kept by this worker process for its next tasks.

    Only the latest such object is kept: workers live on from job to job, and
    the memories of one operator must not add to those of the next.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with a null text as the empty one; other columns are left out."""
    return docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``SLICE_BYTES`` of ``column``; a longer value comes alone."""
    for batch in batches:
        size = batch.column(column).nbytes
        rows = max(1, int(batch.num_rows * SLICE_BYTES / max(size, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to bounded Arrow batches of ``docs`` (which has a ``text`` column)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield work(batch)

    return docs.mapInArrow(task, schema)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def _tag(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def named_by_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text), where ``doc_id`` tells rows apart that share an id but not their text.

    It sorts as the ids do, with null ids last.
    """
    name = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"), _tag(docs).alias("tag"))
    return docs.select(name.alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def _those(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    # Stored first, so that a list of proven small size is broadcast and the texts need no shuffle.
    names = stored(names.select("doc_id.id", "doc_id.tag").distinct(), "chosen-documents")
    return docs.join(checked_broadcast(names), docs["doc_id"].eqNullSafe(names["id"]) & (_tag(docs) == names["tag"]), how)


def without(docs: DataFrame, names: DataFrame) -> DataFrame:
    """``docs`` less the rows that ``names`` (``doc_id`` as in ``named_by_text``) lists."""
    return _those(docs, names, "left_anti")


def only(docs: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``names`` (``doc_id`` as in ``named_by_text``) lists."""
    return _those(docs, names, "left_semi")
