"""Merging the small partitions that micro-batches leave in a store.

A micro-batch writes the partition ``<query>-<number>``. Once there are many, they are copied into one partition,
``<query>-<first>_<last>``, which takes the place of all batches from first to last. It appears in one step, by
renaming its finished folder, and from then on readers pass over the partitions that it covers, whether they have
been removed yet or not. So no stop, at any moment, loses or doubles a row. This needs a file system that renames
folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

FILE_BYTES = 128 << 20
BATCHES = re.compile(r"(.+)-(\d+)(?:_(\d+))?")


class Span(NamedTuple):
    """The micro-batches of a streaming query whose rows a partition holds."""

    query: str
    first: int
    last: int
    load_id: str


def spans(load_ids: Iterable[str]) -> list[Span]:
    """The partitions that hold micro-batches, a wider one before those that it covers; other loads are left out."""
    found = ((BATCHES.fullmatch(x), x) for x in load_ids)
    return sorted((Span(m[1], int(m[2]), int(m[3] or m[2]), x) for m, x in found if m), key=lambda s: (s.query, s.first, -s.last))


def covered(load_ids: Iterable[str]) -> list[str]:
    """The partitions whose batches a wider partition holds too."""
    out, query, last = [], None, -1
    for span in spans(load_ids):
        if span.query == query and span.last <= last:
            out.append(span.load_id)
        else:
            query, last = span.query, span.last
    return out


class Folders:
    """Folders of a shared file system, by the session's Hadoop settings."""

    def __init__(self, spark: SparkSession):
        self.new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.settings = spark.sparkContext._jsc.hadoopConfiguration()

    def at(self, path: str):
        found = self.new_path(path)
        return found.getFileSystem(self.settings), found

    def exists(self, path: str) -> bool:
        system, found = self.at(path)
        return bool(system.exists(found))

    def load_ids(self, path: str) -> list[str]:
        """The load ids that a partitioned table has."""
        system, found = self.at(path)
        names = [s.getPath().getName() for s in system.listStatus(found)] if system.exists(found) else []
        return [n.removeprefix("load_id=") for n in names if n.startswith("load_id=")]

    def size(self, path: str) -> int:
        system, found = self.at(path)
        return system.getContentSummary(found).getLength()

    def rename(self, path: str, to: str) -> None:
        system, found = self.at(path)
        if not system.rename(found, self.new_path(to)):
            raise OSError(f"cannot rename {path} to {to}")

    def remove(self, path: str) -> None:
        system, found = self.at(path)
        system.delete(found, True)


class BatchMerger:
    """Keeps the partitions of one run of a streaming query few, in several partitioned tables.

    As soon as a table has ``most`` partitions of single batches they become one, ``most`` of those become one
    again, and so on: a row is copied a few times at most, and the number of partitions grows with the logarithm
    of the number of batches. Partitions of earlier runs are merged too, but only those that this run wrote are
    removed.
    """

    def __init__(self, spark: SparkSession, tables: Iterable[str], work_dir: str, most: int = 32):
        self.spark, self.tables, self.work_dir, self.most = spark, list(tables), work_dir, most
        self.folders, self.written = Folders(spark), set()

    def before_batch(self, query: str, number: int) -> None:
        """Merge what can be merged. A batch that begins means that those before it are never repeated."""
        for table in self.tables:
            ids = self.folders.load_ids(table)
            hidden = set(covered(ids))
            done = [s for s in spans(ids) if s.query == query and s.last < number and s.load_id not in hidden]
            level = 0
            while members := [s for s in done if self._level(s) == level]:
                if len(members) >= self.most:
                    done = [s for s in done if s not in members] + [self._merge(table, members)]
                level += 1
        self.written.add(f"{query}-{number}")

    def _level(self, span: Span) -> int:
        return int(math.log(span.last - span.first + 1, self.most) + 1e-9)

    def _merge(self, table: str, members: list[Span]) -> Span:
        whole = Span(members[0].query, members[0].first, members[-1].last, f"{members[0].query}-{members[0].first}_{members[-1].last}")
        paths = [os.path.join(table, f"load_id={s.load_id}") for s in members]
        work = os.path.join(self.work_dir, uuid.uuid4().hex)
        files = math.ceil(sum(map(self.folders.size, paths)) / FILE_BYTES)
        self.spark.read.parquet(*paths).coalesce(max(1, files)).write.parquet(work)
        self.folders.rename(work, os.path.join(table, f"load_id={whole.load_id}"))
        self.written.add(whole.load_id)
        for span, path in zip(members, paths):
            if span.load_id in self.written:
                self.folders.remove(path)
        return whole
