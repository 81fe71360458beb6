"""Limit the driver's memory footprint while it plans hundreds of consecutive Spark jobs.

Most planning allocations are short-lived, but the JVM does not release that memory on its own. The
heap shrinks, and Spark cleans up the broadcasts and shuffles of finished jobs, only after garbage
collection. Native memory freed by the JIT compiler stays with the C allocator until it is trimmed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

RELEASE_SECONDS = 4


@contextmanager
def releasing_memory(
    spark: SparkSession, seconds: float = RELEASE_SECONDS
) -> Iterator[None]:
    """Release unused memory to the OS on entry, and then at intervals of `seconds` until exit.

    GC is triggered only if the heap has grown, and never in local mode, where tasks share the heap.
    """
    stop_event = Event()
    is_local = spark.sparkContext.master.partition("[")[0] == "local"

    def release_periodically() -> None:
        runtime = spark._jvm.java.lang.Runtime.getRuntime()
        heap_bytes = runtime.totalMemory()
        trim_native_memory(spark)
        while not stop_event.wait(seconds):
            if not is_local and runtime.totalMemory() > heap_bytes:
                runtime.gc()
            heap_bytes = runtime.totalMemory()
            trim_native_memory(spark)

    thread = Thread(target=release_periodically, name="release-memory", daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def trim_native_memory(spark: SparkSession) -> bool:
    """Run `jcmd System.trim_native_heap` inside the JVM. Return False if it is unsupported."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The class of `mbean_server` is not exported, so Py4J can only call it through its interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    try:
        invoke.invoke(mbean_server, arguments)
    except Py4JJavaError:
        return False
    return True
