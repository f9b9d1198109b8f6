"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import ctypes
import gc
import platform
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from larkwood.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_NARROW_PLAN_NODES = ("Project", "Filter", "Generate", "SubqueryAlias")

_LISTENER_TIMEOUT_MS = 5000

_scratch_dir_lock = threading.Lock()

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _scratch_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not current_dir or not current_dir.startswith(
                files.qualify_path(spark, configured_dir)
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="larkwood-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch directory, truncating its lineage.

    A plain column projection of already materialized data is returned unchanged.
    """
    plan = rows._jdf.queryExecution().analyzed()
    while _is_column_projection(plan):
        plan = plan.child()
    if _is_materialized(plan):
        return rows
    get_scratch_dir(rows.sparkSession)
    # A DataFrame keeps references to the shuffles it ran, so checkpoint a throwaway copy.
    return rows.select("*").checkpoint()


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless it is already cheap to recompute.

    A DataFrame derived from materialized data without a shuffle is returned unchanged.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in _NARROW_PLAN_NODES or _broadcasts_right_side(plan):
        plan = plan.children().head()
    return rows if _is_materialized(plan) else materialize(rows)


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize to Parquet, which is smaller and allows column pruning but is never deleted."""
    return _parquet_round_trip(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes DataFrames to temporary Parquet tables and frees their shuffles.

    The tables are deleted on exit, so results needed later must be materialized inside the block.
    """
    with files.temporary_folder(spark, get_scratch_dir(spark)) as temp_dir:

        def materialize_temp_table(rows: DataFrame) -> DataFrame:
            table = _parquet_round_trip(rows, f"{temp_dir}/{uuid.uuid4().hex}")
            release_unused(spark)
            return table

        yield materialize_temp_table


def finished_step(rows: DataFrame) -> DataFrame:
    """Materialize a step's result and release upstream resources that are no longer needed."""
    result = materialize(rows)
    release_unused(rows.sparkSession)
    return result


def release_unused(spark: SparkSession) -> None:
    """Free shuffle files and broadcasts that are no longer referenced by any DataFrame.

    Spark cleans them up only after garbage collection, by default up to 30 minutes later. Call this
    between the steps of a long job to limit resource usage to that of a single step. Freed memory
    still held by the allocators of this process and its JVM is also returned to the OS.
    """
    # The shuffles of a job that has just finished survive the first GC pass.
    for _ in range(2):
        gc.collect()
        _drop_java_references(spark)
        spark._jvm.java.lang.System.gc()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
        _trim_java_allocator(spark)


def _trim_java_allocator(spark: SparkSession) -> None:
    """Run `jcmd System.trim_native_heap` from within the JVM, if supported.

    Compiling many plans allocates native memory that garbage collection does not release.
    """
    jvm = spark._jvm
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # Py4J cannot access the server's implementation class, so look up the method on its interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    with suppress(Py4JJavaError):
        next(method for method in methods if method.getName() == "invoke").invoke(
            server, args
        )


def _drop_java_references(spark: SparkSession) -> None:
    """Drain Py4J's finalizer queue and Spark's listener bus, which briefly retain finished plans."""
    finalizer_queue = getattr(spark._jvm._gateway_client, "finalizer_deque", None)
    with suppress(IndexError):
        while finalizer_queue:
            client, target_id = finalizer_queue.pop()
            client.garbage_collect_object(target_id, enqueue=False)
    with suppress(Py4JJavaError):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(_LISTENER_TIMEOUT_MS)


def _parquet_round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_column_projection(plan: JavaObject) -> bool:
    if plan.nodeName() != "Project":
        return False
    project_list = plan.projectList()
    columns = (project_list.apply(index) for index in range(project_list.size()))
    exprs = (
        column.child() if column.nodeName() == "Alias" else column for column in columns
    )
    return all(expr.nodeName() == "AttributeReference" for expr in exprs)


def _broadcasts_right_side(plan: JavaObject) -> bool:
    return (
        plan.nodeName() == "Join" and "broadcast" in plan.hint().rightHint().toString()
    )


def _is_materialized(plan: JavaObject) -> bool:
    match plan.nodeName():
        case "LogicalRDD":
            return plan.rdd().isCheckpointed()
        case "LogicalRelation":
            return not plan.isStreaming() and plan.relation().toString() == "parquet"
        case name:
            return name == "LocalRelation"
