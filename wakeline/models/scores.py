"""History of held-out model scores, persisted in the shared folder across Spark applications."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, desc

from wakeline.sources.scratch import get_shared_folder

logger = logging.getLogger(__name__)


def record_scores(model_name: str, scores: DataFrame) -> None:
    """Append the single row of ``scores`` to the model's history and log it."""
    run_path = (
        f"{_get_history_path(scores.sparkSession, model_name)}/run=r{uuid.uuid4().hex}"
    )
    scores.withColumn("scored_at", current_timestamp()).write.parquet(run_path)
    stored = scores.sparkSession.read.schema(scores.schema).parquet(run_path)
    logger.info("Held-out scores of %s: %s", model_name, stored.first().asDict())


def read_score_history(spark: SparkSession, model_name: str) -> DataFrame:
    """Read the held-out scores of every training run of the model, latest first."""
    return spark.read.parquet(_get_history_path(spark, model_name)).orderBy(
        desc("scored_at")
    )


def _get_history_path(spark: SparkSession, model_name: str) -> str:
    return f"{get_shared_folder(spark)}/wakeline-scores/{model_name}"
