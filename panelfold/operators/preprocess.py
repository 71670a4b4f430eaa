"""Preprocessing fitted on training rows and applied unchanged to all rows.

Fits work on the long form ``(by..., feature, value)``: one row per panel
row and feature, so each statistic is one grouped aggregate over
``(by..., feature)`` whatever the number of features or windows.  Fitted
parameters are small tables keyed by ``(by..., feature)``; applying them is
one join on ``by`` (broadcast: its size is windows x features) and one
``select`` of column expressions.  Groups that a task can hold are fitted there
by the same rules, without the long form.

Three stage orders are offered:

* ``impute_first``: median fill, skew screen (``> 10``), signed log,
  winsorize, standardize.
* ``log_first``: skew screen on observed values (``>= 1``), signed log,
  winsorize, median fill, standardize.
* ``clip_first``: winsorize, median fill, standardize.

Each stage is fitted on the previous stage's training output.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import bias_corrected_skewness, clip, signed_log
from ..functions.grouping import by_size, side_by_side
from ..functions.ranking import approx_quantiles, exact_quantiles
from ..functions.shipping import ship_package
from ..functions.slices import QUANTILE_SLICE, find_slices, number_groups, order_statistics, sums_by_column
from ..session import cut_lineage
from ..spec import FEATURES

PARAM_COLUMNS = ("median", "all_missing", "log", "lower", "upper", "mean", "sd")


def to_long(df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """Unpivot ``features`` into ``(keys..., feature, value)``; NULL values are kept."""
    return df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        list(keys), list(features), "feature", "value"
    )


def fit_median(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Interpolated median of non-NULL values per ``(by, feature)``; ``all_missing`` when none."""
    q = exact_quantiles(long, [*by, "feature"], "value", [0.5])
    return q.select(
        *by, "feature", F.col("n").alias("n_obs"), F.col("q")[0].alias("median"), (F.col("n") == 0).alias("all_missing")
    )


def fit_skewness(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bias-corrected skewness per ``(by, feature)``: NULL below 3 values, 0 when constant."""
    agg = long.groupBy(*by, "feature").agg(
        F.count("value").alias("n"), F.skewness("value").alias("_g1"),
        F.when(F.min("value") == F.max("value"), 0.0).otherwise(F.stddev_pop("value")).alias("_sd"),
    )
    return agg.select(*by, "feature", "n", bias_corrected_skewness(F.col("n"), F.col("_g1"), F.col("_sd")).alias("skewness"))


def skew_flags(skew: DataFrame, overrides: DataFrame | None, threshold: float, strict: bool = True) -> DataFrame:
    """``log`` flag: the override when not NULL, else ``|skewness| > threshold`` (``>=`` if not strict).

    ``overrides`` has ``feature, skewed``.  A NULL skewness gives false.
    """
    test = F.abs("skewness") > threshold if strict else F.abs("skewness") >= threshold
    data_flag = F.coalesce(test, F.lit(False))
    if overrides is None:
        return skew.withColumn("log", data_flag)
    ov = F.broadcast(overrides.select("feature", F.col("skewed").alias("_override")))
    return skew.join(ov, "feature", "left").withColumn("log", F.coalesce("_override", data_flag)).drop("_override")


def fit_bounds(long: DataFrame, by: Sequence[str] = (), lower_q: float = 0.01, upper_q: float = 0.99, approx: bool = False) -> DataFrame:
    """Winsorizing bounds at interpolated training quantiles per ``(by, feature)``."""
    fit = approx_quantiles if approx else exact_quantiles
    q = fit(long, [*by, "feature"], "value", [lower_q, upper_q])
    return q.select(*by, "feature", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"))


def fit_moments(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean and population sd per ``(by, feature)``; an sd of 0 becomes 1.

    Equal values have an sd of exactly 0, where rounding could leave a tiny one.
    """
    constant = F.min("value") == F.max("value")
    agg = long.groupBy(*by, "feature").agg(
        F.when(constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
        F.when(constant, 0.0).otherwise(F.stddev_pop("value")).alias("_sd"),
    )
    return agg.select(
        *by, "feature", "mean", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("sd")
    )


def _join_params(long: DataFrame, params: DataFrame, by: Sequence[str]) -> DataFrame:
    # Parameters hold one row per (by, feature): windows x features, never panel rows.
    return long.join(F.broadcast(params), [*by, "feature"])


@dataclass(frozen=True)
class PreprocessConfig:
    order: str = "impute_first"
    skew_threshold: float = 10.0
    lower_q: float = 0.01
    upper_q: float = 0.99
    approx_quantiles: bool = False

    @property
    def strict_skew(self) -> bool:
        return self.order != "log_first"


IMPUTE_FIRST = PreprocessConfig("impute_first", 10.0)
LOG_FIRST = PreprocessConfig("log_first", 1.0)
CLIP_FIRST = PreprocessConfig("clip_first")
FILL_SCALE = PreprocessConfig("fill_scale")


def _stage_value(stage: str) -> Column:
    v = F.col("value")
    if stage == "fill":
        return F.when(v.isNull(), F.when(F.col("all_missing"), F.lit(0.0)).otherwise(F.col("median"))).otherwise(v)
    if stage == "log":
        return F.when(F.col("log"), signed_log(v)).otherwise(v)
    if stage == "clip":
        return clip(v, F.col("lower"), F.col("upper"))
    if stage == "scale":
        return (v - F.col("mean")) / F.col("sd")
    raise ValueError(stage)


STAGES = {
    "impute_first": ("fill", "log", "clip", "scale"),
    "log_first": ("log", "clip", "fill", "scale"),
    "clip_first": ("clip", "fill", "scale"),
    "fill_scale": ("fill", "scale"),
}


STAGE_PARAMS = {"fill": ("all_missing", "median"), "log": ("log",), "clip": ("lower", "upper"), "scale": ("mean", "sd")}


def stage_values(stage: str, x: np.ndarray, p: Mapping[str, np.ndarray]) -> np.ndarray:
    """``x`` after one stage; NaN is missing, and the parameters have the shape of ``x`` or a single column."""
    if stage == "fill":
        return np.where(np.isnan(x), np.where(p["all_missing"], 0.0, p["median"]), x)
    if stage == "log":
        return np.where(p["log"], np.sign(x) * np.log1p(np.abs(x)), x)
    if stage == "clip":
        return np.where(x < p["lower"], p["lower"], np.where(x > p["upper"], p["upper"], x))
    return (x - p["mean"]) / p["sd"]


def sorted_quantile(x: np.ndarray, n: np.ndarray, q: float) -> np.ndarray:
    """Interpolated quantile of each row of ``x``, which starts with its ``n`` values in order; NaN without any."""
    at = q * (np.maximum(n, 1) - 1)
    below = np.floor(at)
    each = np.arange(len(x))
    lo, hi = x[each, below.astype(int)], x[each, np.ceil(at).astype(int)]
    return np.where(lo == hi, lo, (1 - (at - below)) * lo + (at - below) * hi)


def _fit_shape(
    stage: str, x: np.ndarray, present: np.ndarray, config: PreprocessConfig, skewed: Sequence[bool | None]
) -> dict[str, np.ndarray]:
    """Skewness and log flags, or means and sds, of sorted values."""
    n = present.sum(axis=1)
    seen = np.maximum(n, 1)
    constant = (n > 0) & (x[:, 0] == x[np.arange(len(x)), seen - 1])
    mean = np.where(constant, x[:, 0], np.where(present, x, 0.0).sum(axis=1) / seen)
    off = np.where(present, x - mean[:, None], 0.0)
    squares = (off**2).sum(axis=1)
    level = constant | (squares == 0)
    if stage == "scale":
        return {"mean": mean, "sd": np.where(level, 1.0, np.sqrt(squares / seen))}
    g1 = np.sqrt(n) * (off**3).sum(axis=1) / np.where(level, 1.0, squares) ** 1.5
    skewness = np.where(level, 0.0, g1 * np.sqrt(n * (n - 1.0)) / np.maximum(n - 2, 1))
    skewness = np.where(n < 3, np.nan, skewness)
    by_data = np.abs(skewness) > config.skew_threshold if config.strict_skew else np.abs(skewness) >= config.skew_threshold
    log = np.array([d if s is None else s for d, s in zip(by_data, skewed)], dtype=bool)
    return {"skewness": skewness, "log": log}


def fit_stages(x: np.ndarray, config: PreprocessConfig, skewed: Sequence[bool | None]) -> dict[str, np.ndarray]:
    """The parameters of one group from all its training values: a row for each feature, NaN where missing.

    Every stage keeps the order of the values, so they stay sorted throughout.
    """
    found = {}
    x = np.sort(x, axis=1)
    for stage in STAGES[config.order]:
        present = ~np.isnan(x)
        n = present.sum(axis=1)
        if stage == "clip":
            found["lower"], found["upper"] = (sorted_quantile(x, n, q) for q in (config.lower_q, config.upper_q))
        elif stage == "fill":
            found["median"], found["all_missing"] = sorted_quantile(x, n, 0.5), n == 0
        else:
            found |= _fit_shape(stage, x, present, config, skewed)
        x = stage_values(stage, x, {c: found[c][:, None] for c in STAGE_PARAMS[stage]})
        if stage == "fill":
            x = np.sort(x, axis=1, kind="stable")
    return found


def known_skews(features: Sequence[str], overrides: DataFrame | None) -> list[bool | None]:
    """The ``skewed`` flag that ``overrides`` gives each feature, or None where the data decide."""
    known = {r["feature"]: r["skewed"] for r in overrides.select("feature", "skewed").collect()} if overrides is not None else {}
    return [known.get(f) for f in features]


def prepare_matrix(x: np.ndarray, train: np.ndarray, config: PreprocessConfig, skewed: Sequence[bool | None]) -> np.ndarray:
    """``x``, a row for each panel row, after the stages fitted on ``train``."""
    return apply_stages(x, fit_stages(train.T, config, skewed), config)


def apply_stages(x: np.ndarray, found: Mapping[str, np.ndarray], config: PreprocessConfig) -> np.ndarray:
    """``x``, a row for each panel row, after the stages whose parameters ``fit_stages`` has ``found``."""
    for stage in STAGES[config.order]:
        x = stage_values(stage, x, {c: found[c] for c in STAGE_PARAMS[stage]})
    return x


def _fit_in_tasks(
    train: DataFrame, features: Sequence[str], by: Sequence[str], config: PreprocessConfig, overrides: DataFrame | None
) -> DataFrame:
    """``fit_preprocess`` of groups that a task can hold."""
    ship_package()
    features, by = list(features), list(by)
    skewed = known_skews(features, overrides)
    flags = ("all_missing", "log")
    schema = T.StructType(
        [*(train.schema[k] for k in by), T.StructField("feature", T.StringType())]
        + [T.StructField(c, T.BooleanType() if c in flags else T.DoubleType()) for c in (*PARAM_COLUMNS, "skewness")]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        found = fit_stages(pdf[features].to_numpy(dtype=float).T, config, skewed)
        found = {c: found.get(c, False if c in flags else np.nan) for c in (*PARAM_COLUMNS, "skewness")}
        return pd.DataFrame({"feature": features, **found}).assign(**{k: pdf[k].iloc[0] for k in by})[schema.names]

    rows = train.select(*by, *[F.col(f).cast("double").alias(f) for f in features])
    return cut_lineage(side_by_side(rows, by).groupBy(*by).applyInPandas(fit, schema))


def fit_preprocess(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    config: PreprocessConfig = IMPUTE_FIRST,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Fit the staged transform on training rows.

    Returns one row per ``(by..., feature)`` with ``median, all_missing, log,
    lower, upper, mean, sd`` and the ``skewness`` behind the log decision.
    Each stage's statistics come from the previous stages' training output.
    ``train`` is read several times, so cut its lineage first when it is costly.
    """
    if config.approx_quantiles:
        return _fit_long(train, features, by, config, overrides)
    if not by:
        return _fit_spread(train, features, by, config, overrides)
    return by_size(
        train, by,
        lambda rows: _fit_in_tasks(rows, features, by, config, overrides),
        lambda rows: _fit_spread(rows, features, by, config, overrides),
    )


def _fit_spread(
    train: DataFrame, features: Sequence[str], by: Sequence[str], config: PreprocessConfig, overrides: DataFrame | None
) -> DataFrame:
    """``fit_preprocess`` of groups of any size, whose rows stay where they are.

    No stage changes the order of the values, so every quantile comes from the
    values at a few positions of the raw column.  Skewness, means and sds come
    from sums of powers, taken around the median.
    """
    features, by = list(features), list(by)
    skewed = known_skews(features, overrides)
    wide = train.select(*by, *[F.col(f).cast("double").alias(f) for f in features])
    rows, groups = number_groups(wide, by)
    slices = find_slices(rows, features, QUANTILE_SLICE)
    sizes = {r["_group"]: r["count"] for r in rows.groupBy("_group").count().collect()}
    stages = STAGES[config.order]
    filled_first = stages.index("fill") < stages.index("clip") if "clip" in stages else False
    present = {key: int(counts.sum()) for key, counts in slices.counts.items()}

    def ends(q: float, n: int) -> tuple[int, int]:
        return int(np.floor(q * (n - 1))), int(np.ceil(q * (n - 1)))

    bounds = (config.lower_q, config.upper_q) if "clip" in stages else ()
    positions = {}
    for (g, j), n in present.items():
        if n:
            gaps = sizes[g] - n if filled_first else 0
            places = [k - shift for q in bounds for k in ends(q, n + gaps) for shift in (0, gaps)]
            positions[g, j] = [*ends(0.5, n), *(k for k in places if 0 <= k < n)]
    found = order_statistics(rows, features, slices, positions)

    params = {key: {} for key in present}

    def after(key: tuple[int, int], value: np.ndarray | float, done: Sequence[str]) -> np.ndarray:
        value = np.asarray(value, dtype=float)
        for stage in done:
            value = stage_values(stage, value, params[key])
        return value

    def quantile(key: tuple[int, int], q: float, done: Sequence[str]) -> float:
        n, gaps = present[key], sizes[key[0]] - present[key] if "fill" in done else 0
        if not n + gaps:
            return np.nan

        def at(k: int) -> float:
            own = float(after(key, found[(*key, k)], done)) if 0 <= k < n else (-np.inf if k < 0 else np.inf)
            return own

        def value_at(k: int) -> float:
            # Filled values stand together, between the smaller and the larger ones.
            return max(at(k - gaps), min(at(k), float(after(key, np.nan, done)))) if gaps else at(k)

        lo, hi = (value_at(k) for k in ends(q, n + gaps))
        share = q * (n + gaps - 1) % 1
        return lo if lo == hi else (1 - share) * lo + share * hi

    def powers(done: Sequence[str]) -> dict[tuple[int, int], np.ndarray]:
        centres = {key: float(after(key, quantile(key, 0.5, ()), done)) for key in present}

        def add(g: int, j: int, values: np.ndarray) -> np.ndarray:
            off = after((g, j), values, done) - centres[g, j]
            off = off[~np.isnan(off)]
            return np.array([len(off), off.sum(), (off**2).sum(), (off**3).sum()])

        sums = sums_by_column(rows, features, lambda g, j: 4, add)
        return {key: (centres[key], *own) for key, own in sums.items()}

    for i, stage in enumerate(stages):
        done = stages[:i]
        if stage == "fill":
            for key, n in present.items():
                params[key] |= {"median": quantile(key, 0.5, done), "all_missing": n == 0}
        elif stage == "clip":
            for key in present:
                params[key] |= {"lower": quantile(key, config.lower_q, done), "upper": quantile(key, config.upper_q, done)}
        else:
            for key, (centre, n, s1, s2, s3) in powers(done).items():
                mean = s1 / n if n else np.nan
                squares = s2 - s1 * mean if s2 else 0.0
                if stage == "scale":
                    params[key] |= {"mean": centre + mean, "sd": np.sqrt(squares / n) if squares > 0 else 1.0}
                    continue
                cubes = s3 - 3 * mean * s2 + 2 * n * mean**3
                skewness = 0.0 if squares <= 0 else np.sqrt(n) * cubes / squares**1.5 * np.sqrt(n * (n - 1)) / max(n - 2, 1)
                skewness = skewness if n >= 3 else np.nan
                log = abs(skewness) > config.skew_threshold if config.strict_skew else abs(skewness) >= config.skew_threshold
                known = skewed[key[1]]
                params[key] |= {"skewness": skewness, "log": bool(log if known is None else known)}

    names = (*PARAM_COLUMNS, "skewness")
    flags = ("all_missing", "log")
    table = []
    for (g, j), own in params.items():
        values = [bool(own.get(c, False)) if c in flags else float(own.get(c, np.nan)) for c in names]
        table.append((g, features[j], *[None if v != v else v for v in values]))
    schema = "_group int, feature string, " + ", ".join(f"{c} {'boolean' if c in flags else 'double'}" for c in names)
    return train.sparkSession.createDataFrame(table, schema).join(groups, "_group").select(*by, "feature", *names)


def _fit_long(
    train: DataFrame, features: Sequence[str], by: Sequence[str], config: PreprocessConfig, overrides: DataFrame | None
) -> DataFrame:
    """``fit_preprocess`` with sketched quantiles, over one row for each value.

    The long training data is cached once and read by every stage; the
    parameter table (keys x features rows) is checkpointed after each stage,
    so later stages read it through a broadcast join and plans stay short.
    """
    long = to_long(train, by, features).cache()
    keys = [*by, "feature"]
    params = long.select(*keys).distinct()
    stages = STAGES[config.order]
    done: list[str] = []
    for stage in stages:
        current = _apply_chain(long, params, by, done)
        if stage == "fill":
            fitted = fit_median(current, by).select(*keys, "median", "all_missing")
        elif stage == "log":
            fitted = skew_flags(fit_skewness(current, by), overrides, config.skew_threshold, config.strict_skew)
            fitted = fitted.select(*keys, "skewness", "log")
        elif stage == "clip":
            fitted = fit_bounds(current, by, config.lower_q, config.upper_q, config.approx_quantiles)
        else:
            fitted = fit_moments(current, by)
        params = cut_lineage(params.join(fitted, keys, "left"))
        done.append(stage)
    for c in (*PARAM_COLUMNS, "skewness"):
        if c not in params.columns:
            kind = "boolean" if c in ("all_missing", "log") else "double"
            params = params.withColumn(c, F.lit(None).cast(kind))
    params = params.withColumn("all_missing", F.coalesce("all_missing", F.lit(False))).withColumn(
        "log", F.coalesce("log", F.lit(False))
    )
    long.unpersist()
    return params.select(*keys, *PARAM_COLUMNS, "skewness")


def _apply_chain(long: DataFrame, params: DataFrame, by: Sequence[str], stages: Sequence[str]) -> DataFrame:
    """Training values after ``stages`` (in order), still in long form."""
    if not stages:
        return long
    out = _join_params(long, params, by)
    for stage in stages:
        out = out.withColumn("value", _stage_value(stage))
    return out.select(*by, "feature", "value")


def apply_preprocess(
    df: DataFrame,
    params: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    order: str = "impute_first",
) -> DataFrame:
    """Apply fitted parameters to every row of ``df`` (wide form), unchanged.

    The parameters are sent to the tasks; their size is keys x features,
    independent of ``df``.
    """
    stages = STAGES[order]
    if by:
        return _apply_by_key(df, params, features, by, stages)
    one = F.lit(0)
    return _apply_by_key(df.withColumn("_all", one), params.withColumn("_all", one), features, ["_all"], stages).drop("_all")


def _apply_by_key(df: DataFrame, params: DataFrame, features: Sequence[str], by: Sequence[str], stages: Sequence[str]) -> DataFrame:
    """``apply_preprocess`` with parameters for each key: rows carry the number of their key, tasks look the parameters up."""
    ship_package()
    features = list(features)
    names = [c for c in PARAM_COLUMNS if c not in ("all_missing", "log")]
    table = params.dropna(subset=list(by)).select(*by, "feature", *[F.col(c).cast("double").alias(c) for c in PARAM_COLUMNS]).toPandas()
    found = table.groupby(list(by), sort=False)
    numbers = found.ngroup().to_numpy()
    place = table["feature"].map({f: i for i, f in enumerate(features)}).to_numpy()
    values = {c: np.full((found.ngroups, len(features)), np.nan if c in names else 0.0) for c in PARAM_COLUMNS}
    for c, grid in values.items():
        grid[numbers, place] = table[c].to_numpy(dtype=float)
    firsts = table.loc[~pd.Series(numbers).duplicated().to_numpy(), list(by)]
    keys = T.StructType([*(params.schema[k] for k in by), T.StructField("_key", T.IntegerType())])
    rows = [(*k, i) for i, k in enumerate(firsts.astype(object).itertuples(index=False, name=None))]
    others = [c for c in df.columns if c not in set(features)]
    wide = df.select(*others, *[F.col(f).cast("double").alias(f) for f in features])
    columns = wide.columns
    numbered = wide.join(F.broadcast(df.sparkSession.createDataFrame(rows, keys)), list(by)).select(*columns, "_key")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("_key").to_numpy()
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
            for stage in stages:
                x = stage_values(stage, x, {c: values[c][key] for c in STAGE_PARAMS[stage]})
            done = [pa.array(column, from_pandas=True) for column in x.T]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *done], names=columns)

    return numbered.mapInArrow(apply, wide.schema)
