"""A folder of versioned Parquet tables with atomic publication.

Each table lives in ``<root>/<name>/``.  Publishing writes a complete new
version folder and only then adds a small commit marker naming it; readers
follow the newest marker, so they see either the previous complete version
or the new complete version, never a partial one.  Markers are created with
a write-then-rename, which is atomic on HDFS-compatible file systems.
Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARK = "_commit-"
# Version folders are named like partitions, so that several of them are read as one table with its own partitions.
_FOLDER = "_folder"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---- low-level file helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
        out = self._fs.create(self._Path(tmp), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(self._Path(tmp), self._Path(path)):
            raise OSError(f"could not commit {path}")

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    # ---- tables ---------------------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        return sorted(int(f[len(_MARK):]) for f in self._list(f"{self.root}/{name}")
                      if f.startswith(_MARK) and ".tmp-" not in f)

    def _marker(self, name: str) -> list[str] | None:
        found = self.versions(name)
        if not found:
            return None
        return self._read_text(f"{self.root}/{name}/{_MARK}{found[-1]:08d}").split("\n")

    def current_paths(self, name: str) -> list[str]:
        """The folders that make up the current version: one, or one for each appended batch."""
        marker = self._marker(name)
        return [] if marker is None else marker[0].strip().split("\t")

    def applied_batches(self, name: str) -> list[str]:
        """Batch keys merged into the current version (recorded with it, atomically)."""
        marker = self._marker(name)
        if marker is None or len(marker) < 2 or not marker[1]:
            return []
        return marker[1].split("\t")

    def committed_paths(self, name: str, after: int = 0) -> list[str]:
        """Folders of every version committed since version ``after``, oldest first (for append-only tables)."""
        base = f"{self.root}/{name}"
        return [self._read_text(f"{base}/{_MARK}{v:08d}").split("\n")[0].strip().split("\t")[-1]
                for v in self.versions(name) if v > after]

    def is_committed(self, name: str, version: int) -> bool:
        return self._exists(f"{self.root}/{name}/{_MARK}{version:08d}")

    def publish_version(self, name: str, version: int, df: DataFrame) -> None:
        """Writes ``df`` as the given version, unless that one is committed already.

        A caller that derives the version from its input may so repeat itself
        after a crash.  The marker names just this version's folder.
        """
        if not self.is_committed(name, version):
            path = f"{self.root}/{name}/{_FOLDER}=v{version:08d}-{uuid.uuid4().hex[:8]}"
            df.write.parquet(path)
            self._write_text(f"{self.root}/{name}/{_MARK}{version:08d}", path)

    def read(self, name: str) -> DataFrame | None:
        paths = self.current_paths(name)
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop(_FOLDER)

    def read_batch(self, name: str, batch_key: str) -> DataFrame | None:
        """The rows that one batch has added to an appended table."""
        for version in self.versions(name):
            folders, batches = self._read_text(f"{self.root}/{name}/{_MARK}{version:08d}").split("\n")[:2]
            if batch_key in batches.split("\t"):  # the first such version; its last folder is its own
                path = folders.strip().split("\t")[-1]
                # A batch without new rows has written no file to take the columns from.
                return (self.spark.read.schema(self.read(name).schema).option("basePath", f"{self.root}/{name}")
                        .parquet(path).drop(_FOLDER))
        return None

    def row_count(self, name: str) -> int:
        """Rows of the current version, as counted while it was written; 0 for a table that doesn't exist."""
        marker = self._marker(name)
        if marker is None:
            return 0
        return int(marker[2]) if len(marker) > 2 and marker[2] else self.read(name).count()

    def publish_with(self, name: str, write, batch_key: str | None = None, append: bool = False,
                     rows: Observation | None = None) -> str:
        """Runs ``write(path)`` into a fresh version folder, then commits it.

        ``rows`` has observed how many ``rows`` were written; the marker keeps the total.

        ``batch_key`` names the input batch this version has absorbed; it is
        recorded in the same commit marker, so a batch is applied at most once.
        With ``append`` the new version also keeps the folders of the one before
        it, so that a batch is added without rewriting earlier ones.
        Returns the committed folder.
        """
        found = self.versions(name)
        seq = (found[-1] + 1) if found else 1
        batches = self.applied_batches(name)
        if batch_key is not None and batch_key not in batches:
            batches.append(batch_key)
        earlier = self.row_count(name) if append and rows is not None else 0
        path = f"{self.root}/{name}/{_FOLDER}=v{seq:08d}-{uuid.uuid4().hex[:8]}"
        write(path)
        total = "" if rows is None else str(earlier + rows.get["rows"])
        folders = [*(self.current_paths(name) if append else []), path]
        self._write_text(f"{self.root}/{name}/{_MARK}{seq:08d}", "\n".join(
            ["\t".join(folders), "\t".join(batches), total]))
        return path

    def publish(self, name: str, df: DataFrame, batch_key: str | None = None,
                schema: str | None = None, append: bool = False, partition_by: Sequence[str] = ()) -> DataFrame:
        """Writes ``df`` as the next Parquet version of ``name`` and reads that version.

        With ``schema`` (such as ``id bigint, name string``) the columns are selected by name and cast to the
        declared types first, as an insert into a declared table would.  Columns
        in ``partition_by`` become folders, which later filters on them skip.
        """
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(schema)])
        rows = Observation()
        counted = df.observe(rows, F.count(F.lit(1)).alias("rows"))
        self.publish_with(name, lambda p: counted.write.partitionBy(*partition_by).parquet(p), batch_key, append, rows)
        return self.read(name)

    # ---- run bookkeeping ------------------------------------------------------------
    def step_done(self, run_key: str, step: str) -> bool:
        return self._exists(f"{self.root}/_runs/{run_key}/{step}.done")

    def mark_done(self, run_key: str, step: str) -> None:
        self._write_text(f"{self.root}/_runs/{run_key}/{step}.done", step)

    def batch_applied(self, table: str, batch_key: str) -> bool:
        return batch_key in self.applied_batches(table)
