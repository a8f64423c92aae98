"""Session-level settings shared by all jobs: where outputs and checkpoints go."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cardwatch.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only a local session
    without the setting gets a fresh private folder, which is then registered on
    the session so that every later job of the run agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            # set at run time as a session setting: let DataFrame.checkpoint use it too
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
        )
    root = tempfile.mkdtemp(prefix="cardwatch-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder for written tables, models and run records.

    ``cardwatch.output.dir`` wins when set; otherwise outputs live in a
    ``cardwatch`` folder inside the checkpoint root.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/cardwatch"


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder.

    Runs over different input folders never share outputs, and a rerun of the same
    job over the same input finds its earlier output, models and stream checkpoints.
    """
    from cardwatch import __version__

    # the path as its file system names it, wherever the job is started
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(store.makeQualified(path).toString().encode()).hexdigest()[:10]
    # outputs and stream checkpoints of one package version never mix with another's
    return f"{output_root(spark)}/v{__version__}/{tag}/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on the file system Spark uses for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
