"""Session settings and the shared work folder.

Jobs that store tables (clean feeds, the warehouse, reports, stream state) put them under
the folder the cluster names in ``spark.checkpoint.dir``, which must be on shared storage.
Only a local-mode session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at run time from measured shuffle sizes: join strategy, partition coalescing
    # and splitting of skewed join partitions (one product holds a large share of sales).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "shopledger", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for (cluster settings win when given)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Enough to keep all cores busy while the last tasks of one table end.
TABLES_AT_ONCE = 4


def at_once(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """``work(item)`` for every item, several at a time; the results in the order of the items.

    For jobs that do not need each other's results, such as writing several tables: while one
    waits for its last tasks, the next ones use the free cores. If any fails, those that have
    begun still end, no other begins, and the first error is raised.
    """
    run = inheritable_thread_target(spark)(work)
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        started = [pool.submit(run, item) for item in items]
        try:
            return [s.result() for s in started]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local-mode
    session without one gets a fresh temporary folder, which is also set as its checkpoint
    folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc._jsc.sc().getCheckpointDir()
    if existing.isDefined():
        return existing.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's tables and checkpoints")
    local = tempfile.mkdtemp(prefix="shopledger-")
    sc.setCheckpointDir(local)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/shopledger/{purpose}/{uuid.uuid4().hex}"
