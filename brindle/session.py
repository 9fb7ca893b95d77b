"""Where jobs keep the files they write.

Every written table goes below one *work root*.  On a cluster that root
must be a shared folder; the session's ``spark.checkpoint.dir`` names it.
Only when the session runs in local mode and names no folder do we make
a private one under the system temp folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    If neither is set and the master is local, a fresh folder is made once
    per session and registered as its checkpoint folder.  On a cluster an
    unset folder is an error: a machine-local path would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach before running brindle jobs on a cluster"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="brindle-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


class WorkTables:
    """The tables written within one ``work_tables`` scope."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def only(self, result: DataFrame) -> DataFrame:
        """Remove the scope's tables but for those that ``result`` still reads.

        Tables that other DataFrames read must not be needed any more.  Returns
        ``result``, which keeps working, also after the loss of an executor."""
        files = "\n".join(result.inputFiles()) if self.paths else ""
        unread = [path for path in self.paths if f"/{os.path.basename(path)}/" not in files]
        self.remove(unread)
        return result

    def remove(self, paths: list[str]) -> None:
        """Delete these folders, all of them made in this scope."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in paths:
            self.paths.remove(path)
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


_SCOPE: ContextVar[WorkTables | None] = ContextVar("work_tables", default=None)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[WorkTables]:
    """A scope that owns the tables written in it.

    End it with ``return scope.only(result)``: working tables go as soon as nothing
    needs them.  What the result reads passes to the scope around this one, if
    there is one, and stays otherwise.  After an error all the scope's tables go."""
    outer, scope = _SCOPE.get(), WorkTables(spark)
    token = _SCOPE.set(scope)
    try:
        yield scope
    except BaseException:
        scope.remove(list(scope.paths))
        raise
    finally:
        _SCOPE.reset(token)
    if outer is not None:
        outer.paths += scope.paths


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path below the work root that no earlier run has used; the innermost
    ``work_tables`` scope owns what is written there."""
    path = os.path.join(work_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    if (scope := _SCOPE.get()) is not None:
        scope.paths.append(path)
    return path


def stable_output_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A path below the work root that repeats for the same name and parts.

    Used by jobs whose purpose is re-running into the same table
    (partition overwrite, upsert).
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, "/".join(parts)).hex[:12] if parts else "default"
    return os.path.join(work_root(spark), "tables", f"{name}-{tag}")
