"""Rating and sentiment classifiers on MLlib.

Objectives are stated as "summed log loss + penalty" (penalty strength 1 on
the weights, intercepts unpenalised). MLlib minimises the *mean* loss plus
``regParam`` times the penalty, so the same minimum is reached with
``regParam = 1 / total training weight`` and standardisation off.
Models are fitted on 0-based class indexes; predictions map back to 1-5.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CONFIDENCE = 0.8


@dataclass(frozen=True)
class SoftmaxSpec:
    """A logistic-regression fit. ``penalty`` is 'l2' or 'l1'; ``strength``
    multiplies the penalty against the summed (weighted) log loss."""

    family: str = "multinomial"
    penalty: str = "l2"
    strength: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-6
    one_vs_rest: bool = False


def _estimator(spec: SoftmaxSpec, total_weight: float, features: str, label: str, weight: str | None):
    reg = spec.strength / max(total_weight, 1.0)
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, family="binomial" if spec.one_vs_rest else spec.family,
        regParam=reg, elasticNetParam=1.0 if spec.penalty == "l1" else 0.0,
        standardization=False, maxIter=spec.max_iter, tol=spec.tol, fitIntercept=True,
    )
    if weight:
        lr = lr.setWeightCol(weight)
    if spec.one_vs_rest:
        return OneVsRest(classifier=lr, featuresCol=features, labelCol=label, parallelism=4)
    return lr


def fit_classifier(train: DataFrame, spec: SoftmaxSpec, features: str = "features",
                   label: str = "label", weight: str | None = None) -> Transformer:
    """Fit on ``train`` (label: 0-based class index as double)."""
    if weight:
        total = train.agg(F.sum(weight)).first()[0] or 0.0
    else:
        total = float(train.count())
    return _estimator(spec, total, features, label, weight).fit(train)


def nonzero_weights(model: Transformer) -> int:
    """Non-zero coefficients over all classes of a fitted model."""
    if hasattr(model, "models"):
        return int(sum(int((m.coefficients.toArray() != 0).sum()) for m in model.models))
    if getattr(model, "numClasses", 2) > 2 or model.getFamily() == "multinomial":
        return int((model.coefficientMatrix.toArray() != 0).sum())
    return int((model.coefficients.toArray() != 0).sum())


def prediction_confidence(scored: DataFrame) -> Column:
    """Highest class probability, or 0.8 for models without probabilities."""
    if "probability" in scored.columns:
        return F.array_max(vector_to_array("probability")).cast("double")
    return F.lit(DEFAULT_CONFIDENCE)


def rating_scores(scored: DataFrame, offset: int = 1) -> DataFrame:
    """Add ``rating`` (class + offset, as double) and ``confidence`` (the top
    probability, or 0.8 for models without probabilities)."""
    conf = prediction_confidence(scored)
    return scored.withColumn("rating", (F.col("prediction") + F.lit(offset)).cast("double")) \
                 .withColumn("confidence", conf.cast("double"))


def scoring_model(vectoriser: PipelineModel, classifier: Transformer) -> PipelineModel:
    """Vectoriser and classifier as one model that scores raw text."""
    return PipelineModel(stages=list(vectoriser.stages) + [classifier])
