"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.files import FileSystem

# Scratch folder cleanup callbacks, one list per generation active in the current thread.
_OPEN_GENERATIONS: ContextVar[tuple[list[Callable[[], None]], ...]] = ContextVar(
    "open_generations", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted on application exit or when its generation expires."""
    folder = f"{get_shared_folder(spark)}/wakeline-{purpose}-{uuid.uuid4().hex}"
    cleanup = FileSystem(spark, folder).make_temporary_folder(folder)
    for cleanup_callbacks in _OPEN_GENERATIONS.get():
        cleanup_callbacks.append(cleanup)
    return folder


class ScratchGenerations:
    """Bounds scratch space usage for a loop or streaming job where each step reads only the previous step's output."""

    def __init__(self) -> None:
        self._outdated: list[Callable[[], None]] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one step in a new generation. On success, delete the scratch folders created by earlier steps."""
        cleanup_callbacks: list[Callable[[], None]] = []
        token = _OPEN_GENERATIONS.set((*_OPEN_GENERATIONS.get(), cleanup_callbacks))
        try:
            yield
            while self._outdated:
                self._outdated.pop()()
        finally:
            _OPEN_GENERATIONS.reset(token)
            self._outdated += cleanup_callbacks


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` once, write them to a scratch Parquet table and return that table.

    This truncates the lineage like a checkpoint, but the result is compressed, has a known size and supports
    column pruning.
    """
    spark = rows.sparkSession
    table_path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated reads within a block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
