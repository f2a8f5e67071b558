"""Utilities for fitting MLlib models."""

import uuid

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


def fit(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit ``estimator`` in a separate Spark session.

    A model is sent to the executors together with the session it was fitted in, and Spark 4.1
    cannot serialize a session that has observed metrics, as the load jobs do.
    """
    spark = train_df.sparkSession
    view_name = f"training_{uuid.uuid4().hex}"
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    train_df.createGlobalTempView(view_name)
    try:
        return estimator.fit(spark.newSession().table(f"{global_temp_db}.{view_name}"))
    finally:
        spark.catalog.dropGlobalTempView(view_name)
