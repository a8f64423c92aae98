"""The 38-slot model input: hour and weekday indicators and eight numbers.

Slots 0-22 mark hours 0-22 (hour 23 sets none), slots 23-29 mark weekday values 0-6
with Sunday = 1 (slot 23 is never set, Saturday sets none) and slots 30-37 hold the
eight numbers, min-max scaled on training rows for the logistic model and raw for
the forest.  The indicator widths are fixed by fitting the encoder on the full
calendar domain, so a batch that lacks some hour still gives 38 slots.
"""

from __future__ import annotations

from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schemas import NUMERIC_FEATURES

HOURS = 24
WEEKDAY_VALUES = 8  # day_of_week runs 1-7; the encoder counts categories from 0
FEATURE_SLOTS = (HOURS - 1) + (WEEKDAY_VALUES - 1) + len(NUMERIC_FEATURES)


def calendar_encoder(spark: SparkSession) -> OneHotEncoderModel:
    """One-hot encoder of hour and day_of_week, dropping the last category, fitted on the full domain."""
    domain = spark.range(HOURS).select(
        F.col("id").cast("double").alias("hour"),
        F.least(F.col("id"), F.lit(WEEKDAY_VALUES - 1)).cast("double").alias("day_of_week"),
    )
    encoder = OneHotEncoder(
        inputCols=["hour", "day_of_week"], outputCols=["hour_vec", "weekday_vec"], dropLast=True
    )
    return encoder.fit(domain)


def calendar_indicators(hour: Column, day_of_week: Column) -> tuple[Column, Column]:
    """The same indicators as arrays of doubles, from plain column expressions."""
    hour_vec = F.array(*[F.when(hour == i, 1.0).otherwise(0.0) for i in range(HOURS - 1)])
    weekday_vec = F.array(*[F.when(day_of_week == i, 1.0).otherwise(0.0) for i in range(WEEKDAY_VALUES - 1)])
    return hour_vec, weekday_vec


def complete_rows(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows usable as model input, and the rejected rows that have a null feature."""
    ok = F.lit(True)
    for c in NUMERIC_FEATURES + ["hour", "day_of_week"]:
        ok = ok & F.col(c).isNotNull()
    return prepared.where(ok), prepared.where(~ok)


def number_assembler(output: str = "numbers", more: tuple[str, ...] = ()) -> VectorAssembler:
    return VectorAssembler(inputCols=[*NUMERIC_FEATURES, *more], outputCol=output)


def feature_stages(spark: SparkSession, scaled: bool = True, more: tuple[str, ...] = ()) -> list:
    """Stages from prepared columns to a ``features`` vector; the scaler is fitted with the model.

    ``more`` names further numeric columns, which take the last slots.
    """
    stages = [calendar_encoder(spark), number_assembler("numbers", more)]
    last = "numbers"
    if scaled:
        stages.append(MinMaxScaler(inputCol="numbers", outputCol="scaled"))
        last = "scaled"
    stages.append(VectorAssembler(inputCols=["hour_vec", "weekday_vec", last], outputCol="features"))
    return stages


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col))
