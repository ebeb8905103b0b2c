"""Scorecard model: each feature value is assigned points, which sum to the log-odds of fraud.

The points are logistic regression coefficients. All features are categorical, so identical examples
are aggregated into weighted rows before fitting, and an iteration costs the same for a terabyte as
for a gigabyte. Every observed value gets points, with no minimum frequency. The points are saved as
a human-readable lookup table, which is joined to the input rows for scoring.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    col,
    exp,
    expr,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from txnrisk.functions.columns import collection_literal
from txnrisk.operators.skew import skew_safe_join, with_window_aggregates, sum_of
from txnrisk.storage.files import Location
from txnrisk.storage.workspace import Snapshot, fits_broadcast, temporary_snapshots

_METADATA_FILE = "scorecard.json"
_POINTS_DIR = "points"
# L2 regularisation equivalent to a standard normal prior. Its strength relative to a value's own
# examples does not depend on the size of the training set.
_PRIOR_PRECISION = 1.0
# Training stops when the relative improvement in loss falls below this, not at an iteration limit.
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class Scorecard:
    """Feature SQL, the ``points`` by ``feature`` and ``value``, and the intercept (``base``)."""

    features: dict[str, str]
    base: float
    points: DataFrame = field(compare=False)
    is_small: bool = field(compare=False)

    @classmethod
    def train(
        cls, training_df: DataFrame, features: Mapping[str, str], model_dir: Location
    ) -> Self:
        """Fit on the ``is_fraud`` label and save, unless ``model_dir`` exists. Then load it."""

        def save(staging_dir: Location) -> None:
            with temporary_snapshots():
                intercept, points_df = _fit(training_df, features)
                points_df.write.parquet(str(staging_dir / _POINTS_DIR))
            metadata = {"features": dict(features), "base": intercept}
            (staging_dir / _METADATA_FILE).write_text(json.dumps(metadata, indent=2))

        model_dir.create_atomically(save)
        return cls.load(model_dir)

    @classmethod
    def load(cls, model_dir: Location) -> Self:
        """Load a scorecard saved by ``train``."""
        points_df = model_dir.spark.read.parquet(str(model_dir / _POINTS_DIR))
        metadata = json.loads((model_dir / _METADATA_FILE).read_text())
        return cls(**metadata, points=points_df, is_small=fits_broadcast(points_df))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability``. Null and unseen values contribute no points."""
        features_df = df.withColumn("_values", _values(self.features))
        scored_df = _look_up(
            features_df, list(self.features), self.points, "points", self.is_small
        )
        log_odds = aggregate("_found", lit(self.base), lambda acc, points: acc + points)
        return scored_df.select(
            *df.columns, (1 / (1 + exp(-log_odds))).alias("fraud_probability")
        )


def _values(features: Mapping[str, str]) -> Column:
    return struct(
        *[expr(sql).cast("string").alias(name) for name, sql in features.items()]
    )


def _look_up(
    df: DataFrame,
    feature_names: list[str],
    lookup_df: DataFrame,
    column: str,
    broadcast: bool,
) -> DataFrame:
    """Add ``_found``: an array of the lookup table's ``column`` for each match in ``_values``."""
    for name in feature_names:
        entries_df = lookup_df.filter(col("feature") == name).select("value", column)
        keyed_df = df.withColumn("_value", col("_values")[name])
        df = skew_safe_join(
            keyed_df,
            entries_df.toDF("_value", f"_{name}"),
            ["_value"],
            "left",
            broadcast,
        )
    return df.withColumn(
        "_found", array_compact(array(*[f"_{name}" for name in feature_names]))
    )


def _fit(
    training_df: DataFrame, features: Mapping[str, str]
) -> tuple[float, DataFrame]:
    feature_names = list(features)
    counts_df = training_df.groupBy(
        _values(features).alias("_values"), "is_fraud"
    ).count()
    # Add one featureless example per class so the fit is defined even when a class is absent.
    classes_df = training_df.sparkSession.range(0, 2, numPartitions=1)
    prior_df = classes_df.selectExpr("id AS is_fraud", "1 AS count")
    training = Snapshot(
        counts_df.unionByName(prior_df, allowMissingColumns=True), total=F.sum("count")
    )
    categories = Snapshot(
        training.rows.select("_values.*")
        .unpivot([], feature_names, "feature", "value")
        .dropna()
        .distinct()
    )
    if not categories.count:
        return 0.0, categories.rows.withColumn("points", lit(0.0))

    index_agg = {"place": sum_of(lit(1))}
    indices = Snapshot(
        with_window_aggregates(
            categories.rows,
            [],
            categories.rows.columns,
            before=index_agg,
            at_most=categories.count,
        )
    )
    indexed_df = _look_up(
        training.rows, feature_names, indices.rows, "place", indices.is_small
    )
    regression = LogisticRegression(
        labelCol="is_fraud",
        weightCol="count",
        regParam=_PRIOR_PRECISION / training.measured["total"],
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    encoded_df = Snapshot(indexed_df.select("_found", "is_fraud", "count")).rows
    model = regression.fit(
        encoded_df.withColumn("features", _indicator_vector("_found", categories.count))
    )
    weights = collection_literal(model.coefficients.toArray().tolist(), "array<double>")
    weights_df = classes_df.filter("id = 0").select(
        posexplode(weights).alias("place", "points")
    )
    return model.intercept, indices.rows.join(weights_df, "place").drop("place")


def _indicator_vector(indices_col: str, size: int) -> Column:
    """Build a sparse multi-hot vector. Parsing JSON is the only way to create one in Spark SQL."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": sort_array(indices_col),
        "values": array_repeat(lit(1.0), F.size(indices_col)),
    }
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]
