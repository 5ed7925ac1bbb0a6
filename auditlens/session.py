"""Where jobs keep the files they write between steps.

Jobs that land tables, export files or keep streaming progress need a folder
every executor can reach.  They use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder on the local disk, and it is then recorded as the session's
checkpoint folder so that later jobs agree.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
import weakref

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate and landed files."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if root:
        if not context.getCheckpointDir():
            # Named as a session setting only: DataFrame.checkpoint() needs it on the context too.
            context.setCheckpointDir(root)
        return root.rstrip("/")
    master = context.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="auditlens-")
    context.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/auditlens/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Work that runs in executor-side Python must import its module there. The package
    is zipped once per Spark context and distributed with ``addPyFile``, so it need not
    be installed on the cluster.
    """
    context = spark.sparkContext
    if context in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="auditlens-py-"))
    archive = shutil.make_archive(
        os.path.join(folder, "auditlens"), "zip", root_dir=os.path.dirname(package), base_dir=os.path.basename(package)
    )
    context.addPyFile(archive)
    _SHIPPED.add(context)
