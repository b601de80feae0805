"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings this library is tuned for; every one is a standard Spark option.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "claimlens", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables this library writes: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local session
    without the setting gets a fresh temporary folder, which is then registered as the
    checkpoint folder so that ``DataFrame.checkpoint`` uses it too.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="claimlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:") or "://" not in base:
        local = base[5:] if base.startswith("file:") else base
        os.makedirs(local, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=local)
    import uuid

    return f"{base}/{name}-{uuid.uuid4().hex}"


def run_jobs(*jobs):
    """Run independent Spark actions (zero-argument callables) concurrently; return results.

    Each action is a separate Spark job; submitting them together lets the scheduler overlap
    their stages instead of running one small job after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
