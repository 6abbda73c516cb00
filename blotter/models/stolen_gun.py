"""Estimate the probability of a stolen gun, using records with a known status as training data."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.packed import extract_entry_values, labels
from blotter.storage.scratch import materialize

# Feature hashing keeps the model size fixed regardless of the feed's cardinality.
NUM_FEATURES = 2**13


def stolen_label() -> Column:
    """Return 1 if any gun was stolen, else 0 if any is known not to be stolen, else null."""
    status = F.col("gun_stolen")
    return F.when(status.contains("::Stolen"), 1).when(
        status.contains("::Not-stolen"), 0
    )


@dataclass(frozen=True)
class StolenGunModel:
    """Logistic regression on an incident's characteristics, guns, location and casualties.

    With fewer than two classes in the training data, no regression is fitted and the model falls
    back to the base rate.
    """

    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, records: DataFrame, iterations: int = 15) -> "StolenGunModel":
        """Fit on the records that have a non-null :func:`stolen_label`."""
        labelled = records.select(
            stolen_label().alias("label"), _feature_tokens()
        ).dropna()
        # Collapse identical rows into weighted examples, so that each iteration scans only these.
        examples = materialize(labelled.groupBy("label", "traits").count(), "examples")
        class_counts = dict(examples.groupBy("label").sum("count").collect())
        total = sum(class_counts.values())
        base_rate = (class_counts.get(1, 0) + 1) / (total + 2)
        if len(class_counts) < 2:
            return cls(base_rate, None)
        # An L2 penalty of 1 / total is a standard normal prior on each weight. It shrinks the
        # weights of rare features, and weakens as the training set grows.
        regression = LogisticRegression(
            weightCol="count",
            maxIter=iterations,
            regParam=1 / total,
            standardization=False,
        )
        return cls(base_rate, regression.fit(_hash_features(examples)))

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a gun was stolen, without using its status."""
        if self.regression is None:
            return records.withColumn("score", F.lit(self.base_rate))
        scored = self.regression.transform(
            _hash_features(records.select("*", _feature_tokens()))
        )
        return scored.select(
            *records.columns, vector_to_array("probability")[1].alias("score")
        )


def _feature_tokens() -> Column:
    array_features = {
        "characteristic": labels(F.col("incident_characteristics")),
        "gun_type": extract_entry_values(F.col("gun_type")),
    }
    scalar_features = {
        "state": F.col("state"),
        "location": F.col("location_description"),
        "guns": F.col("n_guns_involved"),
        "fatal": F.col("n_killed") > 0,
    }
    tokens = F.concat(
        *(_format_features(name, values) for name, values in array_features.items()),
        F.array(
            *(_format_feature(name, value) for name, value in scalar_features.items())
        ),
    )
    return F.sort_array(F.array_distinct(tokens)).alias("traits")


def _format_feature(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def _format_features(name: str, values: Column) -> Column:
    return F.transform(values, lambda value: _format_feature(name, value))


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(df)
