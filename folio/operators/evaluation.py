"""Hold-out metrics computed as small aggregations over predictions."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """``rows``, ``correct`` and ``accuracy`` (null when there are no rows)."""
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == F.col(predicted), F.lit(1))).alias("correct"),
    ).select("rows", "correct",
             F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).cast("double").alias("accuracy"))


def confusion_matrix(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Rows per (label, predicted) pair that occurs."""
    return pred.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted")) \
               .agg(F.count(F.lit(1)).alias("rows"))


def class_report(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class seen as a label or a
    prediction; each is 0 when its denominator is 0."""
    cm = confusion_matrix(pred, label, predicted)
    support = cm.groupBy(F.col("label").alias("rating")).agg(F.sum("rows").alias("support"))
    predicted_n = cm.groupBy(F.col("predicted").alias("rating")).agg(F.sum("rows").alias("n_pred"))
    correct = cm.filter(F.col("label") == F.col("predicted")).select(F.col("label").alias("rating"),
                                                                     F.col("rows").alias("tp"))
    merged = support.join(predicted_n, "rating", "full").join(correct, "rating", "left").fillna(0, ["support", "n_pred", "tp"])
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    out = merged.select("rating", F.col("support").cast("bigint").alias("support"),
                        p.cast("double").alias("precision"), r.cast("double").alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1.cast("double"))


def cross_entropy(pred: DataFrame, class_index: str = "class_index", probability: str = "probability") -> DataFrame:
    """Mean -ln(probability of the true class) over rows whose class the
    model knows; ``rows`` is how many were averaged."""
    probs = vector_to_array(probability)
    valid = pred.filter(F.col(class_index).isNotNull() & (F.col(class_index) >= 0)
                        & (F.col(class_index) < F.size(probs)))
    p = F.element_at(probs, (F.col(class_index) + 1).cast("int"))
    return valid.agg(F.count(F.lit(1)).alias("rows"), F.avg(-F.log(p)).alias("mean_loss"))
