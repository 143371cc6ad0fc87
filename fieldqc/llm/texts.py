"""Running Python over document texts in bounded slices, and storing results in the shared folder."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldqc.session import ensure_checkpoint_dir

# Text worked on at one time in a task; arrays per byte and per word take many times as much, and a worker keeps that
# memory for later tasks. A longer text is a slice of its own.
SLICE_BYTES = 1 << 20
# Text split into words at one time, so that a very long text needs no list of all its words.
SPLIT_BYTES = 1 << 20


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice's texts stay under SLICE_BYTES, one row at least."""
    sizes = pc.binary_length(batch.column(column)).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if row > start and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text whose only white space is the space, in lists of bounded size."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def let_workers_import(spark: SparkSession) -> None:
    """Add this package's parent folder to the path of Python workers.

    Workers on other machines need the package installed; workers beside the
    driver then find it even where it is only on the driver's own path.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (paths, root)))


def map_texts(docs: DataFrame, fields: str, fn: Callable[..., dict[str, list]],
              keys: tuple[str, ...] = ("doc_id",), text: str = "text", beside: str | None = None) -> DataFrame:
    """Keep ``keys`` and add ``fields`` (a DDL string) computed by ``fn`` from the texts.

    ``fn`` gets a list of whole texts, null ones as empty, and returns a list
    or array per field, one value per text. With ``beside``, it also gets that
    column's values as an Arrow array. No other column is read, so extra columns
    of any name do no harm.
    """
    let_workers_import(docs.sparkSession)
    chosen = docs.select(*[docs[k] for k in keys], F.coalesce(docs[text], F.lit("")).alias("__text"),
                         *([docs[beside].alias("__beside")] if beside else []))
    schema = T.StructType([*chosen.schema.fields[:len(keys)], *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, n):
                made = fn(part.column(n).to_pylist(), *part.columns[n + 1:])
                columns = [*part.columns[:n], *(made[f.name] for f in schema.fields[n:])]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow)], schema=arrow)

    return chosen.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
