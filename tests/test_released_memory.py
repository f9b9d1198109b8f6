"""Tests that memory freed by a completed step is returned to the operating system."""

import mmap
import sys
from pathlib import Path

from larkwood.sources.scratch import release_unused


def resident_pages():
    return int(Path("/proc/self/statm").read_text().split()[1])


def test_freed_memory_in_fragmented_heap_is_returned_to_os(spark):
    release_unused(spark)
    baseline_pages = resident_pages()
    chunks = [b"x" * 50_000 for _ in range(4000)]
    allocated_pages = resident_pages() - baseline_pages
    chunks[:] = chunks[::-50]
    release_unused(spark)
    assert resident_pages() - baseline_pages < allocated_pages / 4


def test_freed_jvm_off_heap_memory_is_returned_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    chunk_bytes = 100_000
    jvm_pid = spark._jvm.java.io.File("/proc/self").getCanonicalFile().getName()

    def is_resident(address):
        with open(f"/proc/{jvm_pid}/pagemap", "rb", buffering=0) as pagemap:
            pagemap.seek(address // mmap.PAGESIZE * 8)
            return int.from_bytes(pagemap.read(8), sys.byteorder) >> 63

    chunks = [platform.allocateMemory(chunk_bytes) for _ in range(200)]
    for chunk in chunks:
        platform.setMemory(None, chunk, chunk_bytes, 1)
    for chunk in chunks[::2]:
        platform.freeMemory(chunk)
    release_unused(spark)
    resident_count = sum(is_resident(chunk + chunk_bytes // 2) for chunk in chunks[::2])
    for chunk in chunks[1::2]:
        platform.freeMemory(chunk)
    assert resident_count < 50
