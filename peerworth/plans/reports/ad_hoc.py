"""Ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from peerworth.sources.database import Database


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Register each table in ``data_dir`` as a view of the same name and run a Spark SQL query."""
    Database(spark, data_dir).register_views()
    return spark.sql(query)
