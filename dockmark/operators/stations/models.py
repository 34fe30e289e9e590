"""Planning models: day-ahead free dock forecasts, day-ahead fault risk and weekly usage clusters.

Feature windows exclude the current day to prevent target leakage. The train/test split is
chronological: models are fitted on earlier days and evaluated on the most recent ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    element_at,
    exp,
    expm1,
    first,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from dockmark.operators.stations.columns import KEY_COLUMNS
from dockmark.workspace import save_with_metrics

_WEEKDAYS = range(7)


def forecast_free_docks(clean_df: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast day-ahead free docks for the test period, with the station's historical mean as ``baseline``.

    A single linear regression across all stations combines a station's historical means (overall,
    by day of week and by weekday/weekend) with its recent residuals. It is fitted on a log scale
    to limit the influence of outliers.
    """
    log_slots = log1p("slots_libres")
    weekday = F.weekday("extraction_date")
    readings = (
        clean_df.where(col("id").isNotNull())
        .select(
            *KEY_COLUMNS,
            "slots_libres",
            log_slots.alias("label"),
            avg(log_slots).over(_preceding_days_window()).alias("usual"),
        )
        .withColumns(
            {
                "on_weekday": _smoothed_conditional_mean(weekday),
                "on_kind_of_day": _smoothed_conditional_mean(weekday >= 5),
            }
        )
    )
    residual = col("label") - col("on_weekday")
    rolling_residuals = [
        coalesce(avg(residual).over(_preceding_days_window(last=lookback)), lit(0.0))
        for lookback in (1, 3, 7)
    ]
    features = array("on_weekday", "on_kind_of_day", "usual", *rolling_residuals)
    examples = readings.withColumns(
        {
            "inputs": features,
            "earlier_mean": avg("slots_libres").over(_preceding_days_window()),
        }
    )
    train_df, test_df = _train_test_split(
        examples.select(
            *KEY_COLUMNS, "slots_libres", "earlier_mean", "inputs", "label"
        ),
        test_days,
    )
    baseline = first("earlier_mean").over(
        Window.partitionBy("id").orderBy("extraction_date")
    )
    test_df = test_df.withColumn("baseline", baseline).where(
        col("baseline").isNotNull()
    )
    log_prediction = col("inputs")[0]
    if _has_multiple_values(train_df, "label"):
        log_prediction = _linear_score(
            LinearRegression(solver="normal", regParam=1e-6).fit(
                _with_features(train_df)
            )
        )
    # Counts are stored as longs, so clip predictions to the non-negative long range.
    predicted = least(greatest(expm1(log_prediction), lit(0.0)), lit(2.0**63))
    return test_df.select(
        *KEY_COLUMNS,
        col("slots_libres").alias("actual"),
        "baseline",
        predicted.alias("predicted"),
    )


def predict_fault_risk(station_days: DataFrame, test_days: int = 7) -> DataFrame:
    """Predict the probability that a station sends only invalid rows on each day of the test period.

    Faults last for days and recur at the same stations, so the logistic regression uses the fraction
    of bad days over the station's previous 1, 2 and 7 reported days and over all its earlier days.
    """
    label = col("is_bad").cast("double")
    features = array(
        *(
            avg(label).over(_preceding_days_window(last=lookback))
            for lookback in (1, 2, 7, None)
        )
    )
    first_day = F.min("extraction_date").over(_preceding_days_window())
    examples = station_days.withColumns(
        {"label": label, "inputs": features, "first_day": first_day}
    )
    train_df, test_df = _train_test_split(examples, test_days)
    test_df = test_df.where(col("first_day") < col("test_start"))
    risk = element_at("inputs", -1)
    if _has_multiple_values(train_df, "label"):
        # The features have low cardinality, so collapsing duplicates into weighted rows greatly shrinks the optimizer's input.
        weighted_df = train_df.groupBy("inputs", "label").agg(
            count("*").alias("weight")
        )
        model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5).fit(
            _with_features(weighted_df)
        )
        risk = 1 / (1 + exp(-_linear_score(model)))
    return test_df.select(*KEY_COLUMNS, "is_bad", risk.alias("risk"))


def build_weekly_profiles(clean_df: DataFrame) -> DataFrame:
    """Return each station's mean free docks per day of week, starting on Monday and normalized to sum to one.

    Stations are excluded if they have no data for some day of the week or never have a free dock.
    """
    weekday = F.weekday("extraction_date")
    means = [
        avg(when(weekday == day, col("slots_libres"))).alias(f"mean_{day}")
        for day in _WEEKDAYS
    ]
    stations = clean_df.where(col("id").isNotNull()).groupBy("id").agg(*means)
    total = sum(col(f"mean_{day}") for day in _WEEKDAYS)
    profile = array(*(col(f"mean_{day}") / total for day in _WEEKDAYS))
    return stations.where(total > 0).select("id", profile.alias("profile"))


def cluster_weekly_patterns(
    clean_df: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster stations with k-means on the profiles from :func:`build_weekly_profiles`."""
    profiles, metrics = save_with_metrics(
        build_weekly_profiles(clean_df), varies=F.min("profile") < F.max("profile")
    )
    if not metrics["varies"]:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _preceding_days_window(
    *partition_by: Column, last: int | None = None
) -> WindowSpec:
    station_window = Window.partitionBy("id", *partition_by).orderBy("extraction_date")
    return station_window.rowsBetween(-last if last else Window.unboundedPreceding, -1)


def _smoothed_conditional_mean(group_key: Column, prior_weight: float = 0.5) -> Column:
    """Return the mean label over earlier days with the same ``group_key``, shrunk towards the station's overall mean."""
    window = _preceding_days_window(group_key)
    total = coalesce(F.sum("label").over(window), lit(0.0))
    return (total + prior_weight * col("usual")) / (
        count("label").over(window) + prior_weight
    )


def _train_test_split(
    examples: DataFrame, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split by date into a training set, excluding rows with no prior history, and a test set with ``test_start``."""
    day = col("extraction_date")
    examples, metrics = save_with_metrics(
        examples, test_start=date_sub(F.max(day), test_days - 1)
    )
    test_start = lit(metrics["test_start"]).cast("date")
    train_df = examples.where((day < test_start) & col("inputs")[0].isNotNull())
    return train_df, examples.where(day >= test_start).withColumn(
        "test_start", test_start
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as a column expression to avoid shipping the model to executors."""
    terms = (
        float(weight) * col("inputs")[i]
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _has_multiple_values(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` has at least two distinct values, as required to fit a model."""
    return bool(df.agg(F.min(column) < F.max(column)).first()[0])
