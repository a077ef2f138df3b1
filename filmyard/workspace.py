"""Manage intermediate tables on storage shared by all executors."""

import atexit
import io
import shutil
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmyard.session import is_local_mode, setting
from filmyard.storage import Storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local-mode session may fall back to a local temporary directory, which is deleted when
    the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="filmyard-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/filmyard-{spark.sparkContext.applicationId}"


def _unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    return _unique_path(_get_application_dir(spark), label)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting any previous output, and read it back."""
    with Storage(rows.sparkSession).replacing(path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, **options: object) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    The result is a Parquet table on shared storage, so it survives executor loss, downstream
    steps benefit from column pruning, and the planner sees its actual size when choosing a join
    strategy. The upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = _unique_path(_scratch_dir.get() or _get_application_dir(spark), label)
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results that will not be read again.

    Any other DataFrame is ignored.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Storage(df.sparkSession).remove_own(path)


def materialize_iteration(
    rows: DataFrame, label: str, previous_df: DataFrame
) -> DataFrame:
    """Materialize one iteration of a loop and release the previous iteration's table."""
    materialized_df = materialize(rows, label)
    release_materialized(previous_df)
    return materialized_df


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        storage = Storage(spark)
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        storage.write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualified(path))
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the block on exit.

    Results may depend on those tables, so write or collect them before leaving the block.
    """
    with Storage(spark).temporary(_get_application_dir(spark)) as temp_dir:
        token = _scratch_dir.set(temp_dir)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it materialized.

    The intermediate tables are also deleted on failure.
    """
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(materialize, build_fn(), label)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across the actions in a block, and unpersist on exit."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
