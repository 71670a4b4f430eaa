"""Association and feature-IC jobs on the training split."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.linkage import leaf_order, row_distance
from ..operators import association as assoc
from ..operators import selection
from ..session import cut_lineage
from ..sources.tables import table_path
from ..spec import CATEGORICALS, FEATURES, ID, TIME
from . import inputs


def pearson_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = inputs.train_panel(spark, data_dir)
    m = assoc.pearson_matrix(train, FEATURES)
    return m.filter(F.col("a") != F.col("b")).select(
        F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "n", "corr"
    )


def correlation_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.correlation_ratio(inputs.train_panel(spark, data_dir), CATEGORICALS, FEATURES)


def cramers_v_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.cramers_v(inputs.train_panel(spark, data_dir, CATEGORICALS), CATEGORICALS)


def spearman_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = assoc.spearman_matrix(inputs.train_panel(spark, data_dir, FEATURES), [ID, TIME], FEATURES)
    return m.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "rho")


DATE_AS_NUMBER = "eom"


def association_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """55 x 55 mixed-type association over features, the date (as days) and the codes."""
    train = cut_lineage(inputs.train_panel(spark, data_dir, [*FEATURES, *CATEGORICALS]))
    first = train.agg(F.min(TIME)).first()[0]
    numbers = list(FEATURES) + [DATE_AS_NUMBER]
    data = train.withColumn(DATE_AS_NUMBER, F.datediff(F.col(TIME), F.lit(first)).cast("double"))
    num = assoc.pearson_matrix(data, numbers)
    num_pairs = num.filter(F.col("a") != F.col("b")).select("a", "b", F.lit("pearson").alias("kind"), F.col("corr").alias("value"))
    num_pairs = num_pairs.unionByName(num_pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "kind", "value"))
    eta = assoc.correlation_ratio(data, CATEGORICALS, numbers)
    eta_pairs = eta.select(F.col("category").alias("a"), F.col("feature").alias("b"), F.lit("eta").alias("kind"), F.col("eta").alias("value"))
    eta_pairs = eta_pairs.unionByName(eta_pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "kind", "value"))
    cv = assoc.cramers_v(data, CATEGORICALS)
    cv_pairs = cv.select(F.col("column_a").alias("a"), F.col("column_b").alias("b"), F.lit("cramer").alias("kind"), F.col("v").alias("value"))
    cv_pairs = cv_pairs.unionByName(cv_pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "kind", "value"))
    names = numbers + list(CATEGORICALS)
    diag = spark.createDataFrame([(c, c, "self", 1.0) for c in names], "a string, b string, kind string, value double")
    out = num_pairs.unionByName(eta_pairs).unionByName(cv_pairs).unionByName(diag)
    return out.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "kind", "value")


def order_by_dendrogram(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """``col_a, col_b, value`` with the positions of both columns among the leaves of the matrix's dendrogram.

    Columns are alike when their absolute values towards all columns are; ties follow ``names``.
    The matrix has one row per pair of columns, so the driver can hold it.
    """
    at = {name: i for i, name in enumerate(names)}
    values = np.full((len(names), len(names)), np.nan)
    for a, b, value in matrix.select("col_a", "col_b", "value").collect():
        values[at[a], at[b]] = np.nan if value is None else abs(value)
    places = [(names[i], k + 1) for k, i in enumerate(leaf_order(row_distance(values)))]
    place = F.broadcast(matrix.sparkSession.createDataFrame(places, "name string, pos int"))
    out = matrix.join(place.toDF("col_a", "pos_a"), "col_a").join(place.toDF("col_b", "pos_b"), "col_b")
    return out.select("col_a", "col_b", "pos_a", "pos_b", "value")


def ordered_association_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The association matrix with related characteristics, codes and the date side by side."""
    matrix = cut_lineage(association_matrix_job(spark, data_dir))
    columns = spark.read.parquet(table_path(data_dir, "stock_months")).columns
    names = {DATE_AS_NUMBER, *FEATURES, *CATEGORICALS}
    return order_by_dendrogram(matrix, [c for c in columns if c in names])


def feature_ic_job(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    ics = selection.monthly_feature_ic(inputs.train_panel(spark, data_dir), FEATURES, min_rows=min_rows)
    return selection.mean_feature_ic(ics, FEATURES)


def feature_ic_leaderboard_job(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    ics = selection.monthly_feature_ic(inputs.panel(spark, data_dir), FEATURES, min_rows=min_rows)
    return selection.ic_leaderboard(ics, FEATURES)
