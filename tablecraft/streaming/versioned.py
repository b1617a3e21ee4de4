"""A keyed result table kept current by streaming micro-batches.

Each micro-batch ``N`` writes a complete new version of the table into
``<root>/v=<N>``, computed from the newest *earlier* version plus batch N's
deltas.  That makes every batch idempotent: if a batch is replayed after a
failure or restart (Structured Streaming replays the last uncommitted epoch),
it rebuilds exactly the same version instead of adding its deltas twice.
Readers take the newest version that has Spark's ``_SUCCESS`` marker.

The table is small relative to the stream (one row per key), so rewriting it
per batch is cheap next to the batch itself; a lakehouse MERGE would do the
same job where one is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


class VersionedTable:
    """Keyed table with per-batch versions; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written_here: list[int] = []

    def latest(self, before: int | None = None) -> DataFrame:
        vs = [v for v in committed_versions(self.spark, self.root) if before is None or v < before]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(version_path(self.root, vs[-1]))

    def upsert(self, batch_id: int, delta: DataFrame, keys: list[str], sums: list[str], maxes: list[str] = ()) -> None:
        """New version = previous version merged with per-key deltas (sums add, maxes take the max).

        ``delta`` may hold several rows for a key.
        """
        prev = self.latest(before=batch_id)
        cols = list(keys) + list(sums) + list(maxes)
        both = prev.select(*cols).unionByName(delta.select(*cols))
        merged = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxes])
        merged.write.mode("overwrite").parquet(version_path(self.root, batch_id))
        self._written_here.append(batch_id)
        self._drop_old()

    def _drop_old(self) -> None:
        """Remove versions this object wrote earlier in this run, keeping the last two."""
        keep = sorted(self._written_here)[-2:]
        for v in list(self._written_here):
            if v not in keep:
                fs, p = _fs(self.spark, version_path(self.root, v))
                if fs.exists(p):
                    fs.delete(p, True)
                self._written_here.remove(v)
