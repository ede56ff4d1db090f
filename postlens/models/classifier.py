"""A sentiment classifier using unigram and bigram features."""

from __future__ import annotations

import math
import posixpath
from statistics import NormalDist

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    unwrap_udt,
)

from postlens.functions.text import build_bigrams, extract_prose_terms
from postlens.models.holdout import is_held_out, report_success_rate
from postlens.primitives.reuse import materialise

_MAX_CLASSES = 100


def _with_ngrams(posts_df: DataFrame) -> DataFrame:
    unigrams_df = posts_df.withColumn("grams", extract_prose_terms("body"))
    return unigrams_df.withColumn("grams", concat("grams", build_bigrams("grams")))


def _critical_chi_square(n_classes: int, significance: float) -> float:
    """Return the chi-square critical value using the Wilson-Hilferty approximation."""
    dof = max(n_classes - 1, 1)
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance - NormalDist().inv_cdf(significance) * math.sqrt(variance)) ** 3
    )


def _select_significant_features(
    hashed_df: DataFrame, class_sizes: list[int], significance: float
) -> list[int]:
    """Return indices of features whose class distribution differs significantly from the priors."""
    priors = [size / sum(class_sizes) for size in class_sizes]
    chi_square_sql = " + ".join(
        f"pow(count_if(label = {label}) - {prior}d * count(*), 2) / ({prior}d * count(*))"
        for label, prior in enumerate(priors)
    )
    significant_df = (
        hashed_df.select("label", explode(unwrap_udt("slots")["indices"]).alias("slot"))
        .groupBy("slot")
        .agg(expr(f"{chi_square_sql} AS chi_square"))
        .filter(col("chi_square") >= _critical_chi_square(len(priors), significance))
    )
    return sorted(significant_df.select("slot").toArrow()["slot"].to_pylist())


class SentimentClassifier:
    """Bernoulli naive Bayes over n-grams, hashed to bound the model size without a vocabulary."""

    def __init__(self, pipeline_model: PipelineModel) -> None:
        self._stages = pipeline_model

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, n_features: int = 2**20, significance: float = 0.01
    ) -> SentimentClassifier:
        """Train on posts with ``body`` and ``sentiment`` columns.

        Unigrams and bigrams are hashed into ``n_features`` buckets. Features are selected by a
        chi-square test at the given ``significance`` level, with no limit on the number selected.
        """
        class_counts = (
            labelled_df.groupBy("sentiment")
            .count()
            .orderBy("sentiment")
            .take(_MAX_CLASSES + 1)
        )
        if not 0 < len(class_counts) <= _MAX_CLASSES:
            raise ValueError(
                f"training needs rated posts of 1 to {_MAX_CLASSES} sentiments"
            )
        class_names = [name for name, _ in class_counts]
        label = (array_position(lit(class_names), col("sentiment")) - 1).alias("label")
        hashing_tf = HashingTF(
            numFeatures=n_features, binary=True, inputCol="grams", outputCol="slots"
        )
        hashed_df = hashing_tf.transform(
            _with_ngrams(labelled_df).select("grams", label)
        )
        selected = _select_significant_features(
            hashed_df, [size for _, size in class_counts], significance
        )
        # VectorSlicer requires at least one index.
        slicer = VectorSlicer(
            inputCol="slots", outputCol="features", indices=selected or [0]
        )
        nb_model = NaiveBayes(modelType="bernoulli").fit(slicer.transform(hashed_df))
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=class_names
        )
        return cls(PipelineModel([hashing_tf, slicer, nb_model, decoder]))

    @classmethod
    def load(cls, path: str) -> SentimentClassifier:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self._stages.save(path)

    def predict(self, posts_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` sentiment and its ``confidence``. Supports streaming DataFrames."""
        confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
        scored_df = self._stages.transform(_with_ngrams(posts_df))
        return scored_df.select(*posts_df.columns, "predicted", confidence)


def label_remaining_posts(posts_df: DataFrame, output_dir: str) -> DataFrame:
    """Fit on the training split, save under ``output_dir`` and predict all remaining posts.

    ``posts_df`` must have one row per ``id``, with a ``body`` and a nullable ``sentiment``.
    """
    posts_df = materialise(posts_df.withColumn("held_out", isnotnull("sentiment")))
    if posts_df.isEmpty():
        return posts_df.selectExpr(
            "id", "held_out", "sentiment AS predicted", "0d AS confidence"
        )
    is_training = col("held_out") & ~is_held_out()
    model_path = posixpath.join(output_dir, "model")
    SentimentClassifier.fit(posts_df.filter(is_training)).save(model_path)
    predictions_df = SentimentClassifier.load(model_path).predict(
        posts_df.filter(~is_training)
    )
    outcomes_df = predictions_df.filter("held_out").selectExpr(
        "predicted = sentiment AS success"
    )
    report_success_rate(outcomes_df, "accuracy", output_dir)
    return predictions_df.select("id", "held_out", "predicted", "confidence")
