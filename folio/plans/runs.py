"""Jobs over the run log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import runs as run_ops
from folio.sources.tables import read_table


def run_leaderboard(spark: SparkSession, tables_dir: str,
                    experiment: str = run_ops.DEFAULT_EXPERIMENT) -> DataFrame:
    """One experiment's logged runs, best accuracy first."""
    return run_ops.run_leaderboard(read_table(spark, tables_dir, "model_runs"), experiment)


def best_run(spark: SparkSession, tables_dir: str,
             experiment: str = run_ops.DEFAULT_EXPERIMENT) -> DataFrame:
    """The experiment's most accurate logged run, or no row."""
    best = run_ops.best_run(read_table(spark, tables_dir, "model_runs"), experiment)
    return best.select("run_id", "run_name", "accuracy", "start_time")


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version numbers of every registered model's runs in start order."""
    return run_ops.model_versions(read_table(spark, tables_dir, "model_runs"))
