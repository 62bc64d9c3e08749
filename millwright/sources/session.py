"""Sessions that share the cluster but not their settings and views."""

from __future__ import annotations

from pyspark.sql import SparkSession


def own_session(spark: SparkSession) -> SparkSession:
    """A session with the caller's settings and none of its views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
