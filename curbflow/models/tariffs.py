"""Least-squares estimation of the tariff for each vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, covar_pop, lit, sqrt, when

from curbflow.plans.trips import get_current_trips, is_plausible
from curbflow.schemas import DEFAULT_VEHICLE

# Distance and duration are treated as collinear if 1 - correlation^2 does not exceed this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit price / surge = base_fare + per_km * distance + per_minute * duration.

    With two predictors there is a closed-form solution in the means and covariances, so all vehicle
    types are fitted in one aggregation. The estimates are null if the solution isn't unique.
    """
    measures = ("distance_km", "duration_min", "price", "surge_multiplier")
    variables = {
        "k": col("distance_km"),
        "m": col("duration_min"),
        "f": col("price") / col("surge_multiplier"),
    }
    covariance_pairs = ("kk", "mm", "ff", "km", "kf", "mf")
    moments = (
        get_current_trips(trips, "vehicle_type", *measures)
        .filter(is_plausible(*measures))
        .groupBy(coalesce("vehicle_type", lit(DEFAULT_VEHICLE)).alias("vehicle_type"))
        .agg(
            count("*").alias("trip_count"),
            *(avg(value).alias(name) for name, value in variables.items()),
            *(
                covar_pop(variables[a], variables[b]).alias(a + b)
                for a, b in covariance_pairs
            ),
        )
        .filter(col("trip_count") >= min_trips)
    )
    var_k, var_m, var_f, cov_km, cov_kf, cov_mf = map(col, covariance_pairs)
    determinant = var_k * var_m - cov_km * cov_km
    determinant = when(
        determinant > _COLLINEARITY_TOLERANCE * var_k * var_m, determinant
    )
    per_km = (cov_kf * var_m - cov_mf * cov_km) / determinant
    per_minute = (cov_mf * var_k - cov_kf * cov_km) / determinant
    residual_variance = var_f - per_km * cov_kf - per_minute * cov_mf
    return moments.select(
        "vehicle_type",
        "trip_count",
        (col("f") - per_km * col("k") - per_minute * col("m")).alias("base_fare"),
        per_km.alias("per_km"),
        per_minute.alias("per_minute"),
        sqrt(F.abs(residual_variance)).alias("rmse"),
    )
