"""Where jobs keep the tables they write, and how they cut long lineages.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh, uniquely named subfolder
there, so a run never overwrites what another run (or its own input) reads.
Jobs cut long lineages by writing such a table and reading it back
(``materialize``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Only a local session without that setting gets a private temporary
    folder (one per application); a cluster session must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="feedstar-")
    return _LOCAL_ROOTS[app]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder under the checkpoint root; whoever writes there creates it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/feedstar/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but stores columnar,
    compressed files, which are faster to write and read than serialised rows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
