"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.session import new_run_dir


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint folder."""
    return new_run_dir(spark, name)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
