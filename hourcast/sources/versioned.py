"""Parquet tables whose files are listed in numbered versions.

Each write adds a folder of its own. A version is a small file that says, for
every value of the partition column, which write holds its rows. Publishing
is one rename of that file, so a reader sees the table before an update or
after it, never a mix, and a write that fails before the rename leaves the
table as it was. Files of other partitions are neither read nor touched.

Older versions and their files stay, so that running readers can finish.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConcurrentUpdate(RuntimeError):
    """Another update published its version first; this one changed nothing."""


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


@dataclass
class Version:
    """Which write holds each partition value, and the notes published with it."""

    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass
class VersionedTable:
    """A table at ``path`` with the given columns, partitioned by one of them.

    Partition values are dates or plain words: letters, digits and hyphens.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    partition: str

    def current(self) -> Version:
        fs, folder = hadoop_fs(self.spark, os.path.join(self.path, "versions"))
        if not fs.exists(folder):
            return Version()
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return Version()
        stream = fs.open(hadoop_fs(self.spark, os.path.join(self.path, "versions", newest))[1])
        try:
            return Version(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def files(self, parts: Collection | None = None) -> dict[str, str]:
        """The folder of each partition value, or of those in ``parts`` only."""
        wanted = None if parts is None else {str(p) for p in parts}
        return {
            part: os.path.join(self.path, "data", f"write={write}", f"{self.partition}={part}")
            for part, write in self.current().writes.items()
            if wanted is None or part in wanted
        }

    def read(self, parts: Collection | None = None) -> DataFrame:
        """The newest version's rows, of the partition values in ``parts`` only if given."""
        folders = sorted(self.files(parts).values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", os.path.join(self.path, "data")).parquet(*folders)
        return rows.select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, dealt: bool = False, **measured: Column) -> tuple[str, dict]:
        """Store rows in a folder that no version names yet; returns its name and the aggregates ``measured`` on the way.

        Rows are dealt by partition value and the column after it in
        ``schema``'s order, so a large partition is written by several tasks.
        Rows already ``dealt`` by partition value are written as they lie.
        """
        name = uuid.uuid4().hex
        rows = rows.select(*self.schema.fieldNames())
        if not dealt:
            others = [c for c in self.schema.fieldNames() if c != self.partition]
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(n, self.partition, *others[:2])
        observation = Observation()
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"), *(c.alias(k) for k, c in measured.items()))
        rows.write.option("compression", "zstd").partitionBy(self.partition).parquet(os.path.join(self.path, "data", f"write={name}"))
        return name, observation.get

    def publish(self, write: str, parts: Collection | None, base: Version | None = None, **notes) -> None:
        """Let a write replace the partition values ``parts``, or the whole table.

        Values that the write holds no rows of end empty. ``base`` is the
        version that the write was computed from, by default the newest; if
        another one was published since, nothing changes.
        """
        base = base or self.current()
        fs, folder = hadoop_fs(self.spark, os.path.join(self.path, "data", f"write={write}"))
        prefix = f"{self.partition}="
        held = [s.getPath().getName()[len(prefix) :] for s in fs.listStatus(folder) if s.getPath().getName().startswith(prefix)]
        gone = set(base.writes) if parts is None else {str(p) for p in parts}
        writes = {part: w for part, w in base.writes.items() if part not in gone} | dict.fromkeys(held, write)
        self._switch(Version(base.number + 1, writes, base.notes | notes))

    def _switch(self, version: Version) -> None:
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        hadoop = jvm.org.apache.hadoop.fs
        fs, draft = hadoop_fs(self.spark, os.path.join(self.path, "versions", f"draft-{uuid.uuid4().hex}"))
        final = hadoop.Path(os.path.join(self.path, "versions", f"{version.number:012}.json"))
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(vars(version)).encode()))
        finally:
            stream.close()
        context = hadoop.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(final):
            raise ConcurrentUpdate(f"version {version.number} of {self.path} exists")
        # Without the option to overwrite, the rename fails if the name was taken in the meantime.
        context.rename(draft, final, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
