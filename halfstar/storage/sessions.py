"""Spark sessions with their own configuration, so that a job never modifies its caller's settings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Disabling artifact isolation lets these sessions share Python workers and generated code.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return ``spark`` if it already has ``settings``, otherwise a new session with its config plus these overrides."""
    if all(spark.conf.get(key) == value for key, value in settings.items()):
        return spark
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a session that deletes shuffle files after each step, for jobs whose steps read only materialized tables."""
    return get_session_with_settings(spark, SHUFFLE_CLEANUP_SETTINGS)


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame's logical plan to another session.

    A global temp view would also work, but dropping it uncaches the caller's DataFrame.
    """
    dataset_class = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )
