"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A full GC is only worthwhile once the allocated heap exceeds this fraction of its maximum size.
ROOMY_HEAP_SHARE = 0.5

Item = TypeVar("Item")
Result = TypeVar("Result")

# Each materialized DataFrame's folder, and the folders created in the current ``own_scratch``.
_FOLDER_OF: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_OWN_FOLDERS: ContextVar[list[Folder]] = ContextVar("own_folders")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster never does, since its executors
    would not see each other's files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{shared_folder(spark)}/tillflow/{purpose}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The files are kept until the application exits, unless ``delete_materialized`` or
    ``own_scratch`` deletes them first.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_temp_path(spark, "scratch"))
    rows.write.parquet(folder.path)
    folder.remove_on_exit()
    _OWN_FOLDERS.get([]).append(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _FOLDER_OF[materialized_df] = folder
    return materialized_df


def delete_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. It must not be read afterwards."""
    _FOLDER_OF.pop(materialized_df).remove()


def _trim_native_heap(spark: SparkSession) -> None:
    """Ask the JVM to return freed native memory to the OS, if supported."""
    java = spark._jvm.java
    management = spark._jvm.javax.management
    # The MBean server's implementation class is not exported, so call it through its interface.
    interface = java.lang.Class.forName("javax.management.MBeanServerConnection")
    invoke = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    arguments = spark.sparkContext._gateway.new_array(
        java.lang.Object, invoke.getParameterCount()
    )
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )


def release_memory(spark: SparkSession) -> None:
    """Release driver JVM memory used by completed jobs back to the OS.

    Query plans, broadcasts and compilation leave garbage on and off the heap. The JVM retains those
    pages, so a long sequence of jobs can exceed a memory limit that no single job would. Does
    nothing in local mode, where tasks reuse that memory.
    """
    if is_single_process(spark):
        return
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.totalMemory() > ROOMY_HEAP_SHARE * runtime.maxMemory():
        runtime.gc()
    _trim_native_heap(spark)


@contextmanager
def own_scratch() -> Iterator[None]:
    """Delete data materialized in the block on exit. Results must be written to tables first."""
    token = _OWN_FOLDERS.set(folders := [])
    try:
        yield
    finally:
        _OWN_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
