"""Constants of the metering domain and session helpers.

The constants are the rules the jobs apply to deliveries. The session
helpers give a Spark session with the settings the jobs are tuned for and a
shared work folder for checkpoints and written tables.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Wall-clock zone of every local date, hour and text timestamp in deliveries.
LOCAL_TZ = "Europe/Paris"

# A reading above this many Wh for one interval is not plausible.
MAX_PLAUSIBLE_WH = 1_000_000.0

# Base temperature of heating and cooling degree days, in degrees C.
DEGREE_DAY_BASE_C = 18.0

# Sentinel of a failed temperature sensor, and the range of real readings.
SENSOR_FAILURE_C = -99.9
MIN_VALID_C = -60.0
MAX_VALID_C = 60.0

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "enerlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; skew-join splitting handles a meter that holds a large share
    of the rows. The session time zone is UTC so that instants print the same
    everywhere; the jobs never depend on it for local-time arithmetic.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. On a local master
    with no such setting the machine is the whole cluster, so a fresh
    temporary folder is created and recorded in the session. On a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of that machine.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if conf_dir:
        _ensure_context_checkpoint(spark, conf_dir)
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="enerlake-")
        spark.conf.set(CHECKPOINT_CONF, local_dir)
        _ensure_context_checkpoint(spark, local_dir)
        return local_dir
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder on shared storage; the jobs keep "
        "checkpoints and intermediate tables there."
    )


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the work folder for one run of a job."""
    import uuid

    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
