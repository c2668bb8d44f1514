"""What the text operators share: shipping code to workers, shared folders, and Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
#: Most keys that are sent to every executor: 16 MB of numbers.
BROADCAST_KEYS = 1_000_000

_shipped: set[str] = set()
_kept: dict[str, object] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package to every Python worker, once per application.

    Workers then import it even where only the driver has it on its path, and
    keep module-level caches between tasks.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp()) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(app)


def shared_folder(spark: SparkSession) -> str:
    """A new folder's path below ``spark.checkpoint.dir``, which all executors share.

    Without that setting, a local session uses a temporary folder and a cluster
    session fails.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp()
    return f"{base.rstrip('/')}/text-{uuid.uuid4().hex}"


def written(frame: DataFrame) -> DataFrame:
    """The frame as a table in the shared folder: computed once, and safe when executors are lost."""
    path = shared_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """Tables in a new shared folder that last until the result is written."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.tables = spark, shared_folder(spark), 0

    def table(self, frame: DataFrame) -> DataFrame:
        """The frame, computed once and read back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the result to a folder of its own and delete this object's tables."""
        result = written(result)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return result


def small_enough(keys: DataFrame) -> DataFrame:
    """The keys, marked for broadcast if a count shows that they are few; otherwise Spark picks the join."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def start_task(kind: str) -> None:
    """Free what tasks of another kind have left in this worker, which Spark uses again."""
    if _kept.get("kind") != kind:
        _kept.clear()
        _kept["kind"] = kind
        return_memory()


def return_memory() -> None:
    """Hand memory that is free in this worker back to the system, for the executor beside it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def remembered(name: str, make: Callable[[], object]) -> object:
    """This worker's object of that name, made once and kept while tasks of the same kind follow each other."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def map_batches(
    frame: DataFrame,
    rows: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run a generator over the rows of each partition, tuples in and tuples out.

    Arrow carries the rows both ways. Output batches are cut at about 8 MB, so a
    run of long texts does not pile up in a worker.
    """
    ship_package(frame.sparkSession)
    spark_schema = frame.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        start_task(rows.__qualname__)
        arrow = to_arrow_schema(spark_schema)
        incoming = (row for batch in batches for row in batch_rows(batch))
        held: list[tuple] = []
        size = 0
        for row in rows(incoming):
            held.append(row)
            size += 16 * len(row) + sum(len(x) for x in row if isinstance(x, (bytes, str)))
            size += sum(x.nbytes for x in row if hasattr(x, "nbytes"))
            if size > BATCH_BYTES or len(held) >= 50_000:
                yield as_batch(held, arrow)
                held, size = [], 0
        if held:
            yield as_batch(held, arrow)
        del held
        return_memory()

    return frame.mapInArrow(run, spark_schema)


def batch_rows(batch: pa.RecordBatch, step: int = 256) -> Iterator[tuple]:
    """Rows as tuples, turned into Python objects a few hundred at a time."""
    for start in range(0, batch.num_rows, step):
        part = batch.slice(start, step)
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)],
        schema=schema,
    )
