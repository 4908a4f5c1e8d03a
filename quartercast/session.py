"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so wider stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Over TCP, every Python task waits 40 ms for a delayed ACK. Unix domain socket paths have a length limit that
# cluster container directories often exceed, so enabling them on a cluster is left to the administrator.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning is optional and does not affect results."""
    local_conf = LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    builder = SparkSession.builder.appName("quartercast").config(
        map={**DEFAULT_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, without affecting concurrent jobs in the original session."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
