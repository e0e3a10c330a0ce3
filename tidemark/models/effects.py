"""An additive model of categorical features, with coefficients stored as tables.

The cardinality of vendors, inspectors and logged tables grows with the data. One-hot encoding would put all their
coefficients on one machine, so each effect is instead fitted with an aggregation and applied with a join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.skew import salted_join
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.scratch import write_folder

MEDIAN_ACCURACY = 1_000


@dataclass(frozen=True)
class CategoryEffects:
    """An intercept (``base``) plus one effect per stage. A stage is a table of category columns and their ``effect``."""

    base: float
    stages: Sequence[DataFrame] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        factors: Sequence[Sequence[str]],
        path: str,
        *,
        shrinkage: float = 3.0,
        robust: bool = True,
    ) -> CategoryEffects:
        """Fit one stage per factor on the residuals of the previous stages, and save the model to ``path``.

        A factor is a list of columns and may be repeated to refine its effect. Null is its own category. An effect
        estimated from n rows is scaled by n / (n + ``shrinkage``), which shrinks rare categories towards the base.
        ``robust`` uses medians instead of means, to resist unit errors and spikes. ``train_df`` is read once per stage.
        """

        def estimate_centre(value: Column) -> Column:
            return (
                F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)
                if robust
                else F.avg(value)
            )

        model = cls(
            train_df.agg(estimate_centre(F.col(label_col))).collect()[0][0] or 0.0
        )
        shrinkage_weight = F.count("*") / (F.count("*") + shrinkage)
        for index, factor in enumerate(factors):
            effect = (
                estimate_centre(F.col(label_col) - F.col("_so_far")) * shrinkage_weight
            ).alias("effect")
            effects = model.predict(train_df, "_so_far").groupBy(*factor).agg(effect)
            model = cls(
                model.base,
                [*model.stages, write_folder(effects, f"{path}/stage-{index}").read()],
            )
        metadata = {
            "base": model.base,
            "stages": [stage.schema.jsonValue() for stage in model.stages],
        }
        HadoopFileSystem(train_df.sparkSession, path).create_text(
            f"{path}/model.json", json.dumps(metadata)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEffects:
        """Load a model saved by ``fit``."""
        metadata = json.loads(
            HadoopFileSystem(spark, path).read_text(f"{path}/model.json")
        )
        stages = [
            spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/stage-{index}"
            )
            for index, schema in enumerate(metadata["stages"])
        ]
        return cls(metadata["base"], stages)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Unseen categories have an effect of zero."""
        df = df.withColumn(output_col, F.lit(self.base))
        for stage in self.stages:
            joined_df = salted_join(
                df, stage, stage.columns[:-1], "left", nulls_match=True
            )
            df = joined_df.withColumn(
                output_col, F.col(output_col) + F.zeroifnull("effect")
            ).drop("effect")
        return df
