"""Activity classification from the motion features of a single sensor reading."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyloom.ml.features import EmptyTrainingDataError
from tallyloom.operators.ingest import MOTION_AXES


def fit_activity_model(
    readings: DataFrame,
    max_activities: int = 64,
    max_depth: int = 8,
    min_leaf_rows: int = 5,
) -> PipelineModel:
    """Fit a pipeline on motion features and `activity` labels that adds `predicted_activity`.

    Uses a decision tree, which depends only on the order of feature values and is therefore robust
    to outliers. Training is limited to the `max_activities` most frequent activities, because a
    dirty label column may contain any number of spelling variants.
    """
    activity_counts = (
        readings.groupBy("activity").count().orderBy(desc("count"), "activity")
    )
    labels = [row.activity for row in activity_counts.take(max_activities)]
    if not labels:
        raise EmptyTrainingDataError("there are no labelled readings to train on")
    indexer = StringIndexerModel.from_labels(
        labels, "activity", "label", handleInvalid="skip"
    )
    tree = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        maxBins=64,
        seed=0,
        rawPredictionCol="",
        probabilityCol="",
    )
    stages = [
        VectorAssembler(inputCols=list(MOTION_AXES), outputCol="features"),
        tree,
        IndexToString(
            inputCol="prediction", outputCol="predicted_activity", labels=labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(readings))
