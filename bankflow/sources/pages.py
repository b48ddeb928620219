"""Connector for feeds that a service hands out in numbered pages, read in one pass or as a stream.

Pages are counted from 0, only ever added, and never changed. A page is a file ``page-<number>.json`` of JSON
Lines in a folder that every worker reaches; another transport replaces ``_folder``, ``page_count`` and ``page_records``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_NAME = re.compile(r"page-(\d+)\.json")
#: Starting a task's Python worker takes as long as reading dozens of pages.
PAGES_PER_TASK = 128


def page_name(number: int) -> str:
    return f"page-{number:010d}.json"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def page_count(path: str) -> int:
    """The number after that of the last page; 0 without pages."""
    store, folder = _folder(path)
    found = (PAGE_NAME.fullmatch(info.base_name) for info in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)))
    return max((int(m[1]) + 1 for m in found if m), default=0)


def page_records(path: str, number: int) -> list[bytes]:
    """The JSON records of one page."""
    store, folder = _folder(path)
    with store.open_input_stream(f"{folder}/{page_name(number)}") as file:
        return [line for line in file.read().split(b"\n") if line.strip()]


class PageRange(InputPartition):
    """Pages from ``first`` up to but not including ``end``, read by one task."""

    def __init__(self, first: int, end: int):
        self.first, self.end = first, end


class _Pages:
    def __init__(self, options: dict):
        self.path = options["path"]
        self.first = int(options.get("firstpage", 0))
        self.per_task = int(options.get("pagespertask", PAGES_PER_TASK))

    def ranges(self, first: int, end: int) -> list[PageRange]:
        return [PageRange(at, min(at + self.per_task, end)) for at in range(first, end, self.per_task)]

    def read(self, part: PageRange | None) -> Iterator[pa.RecordBatch]:
        """One Arrow batch a page. Spark passes None where there is nothing to read."""
        for number in range(part.first, part.end) if part else ():
            records = page_records(self.path, number)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(records), pa.int64()), pa.array(records, pa.binary()).cast(pa.string())], names=["page", "record"])


class PageReader(_Pages, DataSourceReader):
    def partitions(self) -> list[PageRange]:
        return self.ranges(self.first, page_count(self.path))


class PageStreamReader(_Pages, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"page": self.first}

    def latestOffset(self) -> dict:
        return {"page": max(self.first, page_count(self.path))}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        return self.ranges(start["page"], end["page"])


class PageSource(DataSource):
    """Format ``numbered_pages``: rows ``page, record`` from the pages in ``path``, from ``firstPage`` on, ``pagesPerTask`` to a task."""

    @classmethod
    def name(cls) -> str:
        return "numbered_pages"

    def schema(self) -> str:
        return "page long, record string"

    def reader(self, schema) -> PageReader:
        return PageReader(self.options)

    def streamReader(self, schema) -> PageStreamReader:
        return PageStreamReader(self.options)


def register_pages(spark: SparkSession) -> None:
    """Make ``spark.read.format("numbered_pages")`` and ``readStream`` available in the session."""
    spark.dataSource.register(PageSource)
