"""Random-forest classification of rows with numeric features and a string label."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from wakeline.sources.scratch import cached

# Features are non-negative, so this sentinel lets the trees distinguish missing values from measured ones.
_MISSING_VALUE = -1.0
_SEED = 17


def classify(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    prediction: str,
) -> DataFrame:
    """Fit a random forest on ``train_df`` and add its ``prediction`` to ``df``, or null if ``train_df`` is empty.

    Training rows are partitioned and sorted by their unique ``key`` to make training deterministic.
    """

    def vectorize(input_df: DataFrame) -> DataFrame:
        imputed = {
            f"_{name}": coalesce(col(name).cast("double"), lit(_MISSING_VALUE))
            for name in features
        }
        return VectorAssembler(
            inputCols=list(imputed), outputCol="_features"
        ).transform(input_df.withColumns(imputed))

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    assembled = vectorize(
        train_df.repartition(num_partitions, key).sortWithinPartitions(key)
    ).select("_features", label)
    with cached(assembled) as examples:
        if examples.isEmpty():
            return df.withColumn(prediction, lit(None).cast("string"))
        # handleInvalid="keep" reserves an extra index, so the forest can train even with only one distinct label.
        indexer = StringIndexer(
            inputCol=label, outputCol="_label", handleInvalid="keep"
        ).fit(examples)
        model = RandomForestClassifier(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_index",
            numTrees=50,
            maxDepth=7,
            seed=_SEED,
        ).fit(indexer.transform(examples))
    label_decoder = IndexToString(
        inputCol="_index", outputCol=prediction, labels=indexer.labels
    )
    return label_decoder.transform(model.transform(vectorize(df))).select(
        *df.columns, prediction
    )


def accuracy(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with the ``labelled`` row count, the ``accuracy`` on them, and the majority-class baseline."""
    per_label = (
        predictions.dropna(subset=[label])
        .groupBy(label)
        .agg(
            count("*").alias("rows"),
            count_if(col(label) == col(prediction)).alias("right"),
        )
    )
    return per_label.agg(
        zeroifnull(F.sum("rows")).alias("labelled"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("commonest_share"),
    )
