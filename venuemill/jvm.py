"""Wrappers for features that PySpark exposes only through private JVM handles. No other module uses those handles."""

import time

from pyspark.sql import DataFrame, Observation, SparkSession


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def get_hadoop_configuration(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def observed_values(observation: Observation, timeout_seconds: float = 2) -> dict:
    """Return the observed metrics of a completed action, or an empty dict on timeout.

    Metrics are delivered through Spark's listener bus, which drops events under load. ``Observation.get`` would then
    block indefinitely.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + timeout_seconds
    while not future.isCompleted():
        if time.monotonic() >= deadline:
            return {}
        time.sleep(0.005)
    return observation.get
