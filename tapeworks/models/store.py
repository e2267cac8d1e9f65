"""Model persistence, so that scoring can run independently of training."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, lit, nanvl, zeroifnull
from pyspark.sql.types import DoubleType, StructField, StructType

from tapeworks.storage.parts import Parts

Features = Mapping[str, Column]


def feature_vector(features: Features) -> Column:
    """Assemble zero-centred features into a vector, imputing 0 for nulls and NaNs."""
    values = [zeroifnull(value.cast("double")) for value in features.values()]
    return array_to_vector(array(*[nanvl(value, lit(0.0)) for value in values]))


def save_model(
    spark: SparkSession, model_dir: str, model: MLWritable, features: Features
) -> None:
    """Save the model and its feature schema as the current version in ``model_dir``."""
    schema = StructType([StructField(name, DoubleType()) for name in features])
    Parts(spark, model_dir).replace(model.save, schema)


def resolve_model_path(spark: SparkSession, model_dir: str, features: Features) -> str:
    """Return the current model's path. Raise ``ValueError`` if its features do not match."""
    versions = Parts(spark, model_dir)
    latest_version = versions.newest()
    if versions.schema(latest_version).names != list(features):
        raise ValueError(
            f"the model in {model_dir} takes other features; train it again"
        )
    return latest_version.path
