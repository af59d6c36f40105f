"""Reliability and bias of each source system, estimated from log-transformed quarterly totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.concordance import (
    REPORT_KEY,
    unpivot_against_khis,
    quarterly_sums,
)
from tritally.operators.relations import broadcast_if_small
from tritally.session import checkpoint
from tritally.sources.tables import DataDir, Tables

# Keeps the weight of a source finite when it agrees with the consensus exactly.
_MIN_ERROR = 1e-6


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _update_source_weights(weights: Column) -> Column:
    """Return updated weights for KHIS, DATIM and NDW, each computed as log(total error / source error).

    A source's deviation from the weighted mean is a linear combination of a row's two log ratios to KHIS. Its
    mean squared error can therefore be derived from their three second moments, without rescanning the rows.
    """
    datim_weight = weights[1] / _total(weights)
    ndw_weight = weights[2] / _total(weights)

    def mse(datim_coef: Column, ndw_coef: Column) -> Column:
        cross_term = 2 * datim_coef * ndw_coef * F.col("datim_ndw")
        return (
            _MIN_ERROR
            + datim_coef**2 * F.col("datim_datim")
            + cross_term
            + ndw_coef**2 * F.col("ndw_ndw")
        )

    errors = F.array(
        mse(datim_weight, ndw_weight),
        mse(datim_weight - 1, ndw_weight),
        mse(datim_weight, ndw_weight - 1),
    )
    return F.transform(
        errors, lambda source_error: F.log(_total(errors) / source_error)
    )


def estimate_consensus(quarterly_totals: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a weighted geometric mean for each row of `quarterly_sums` in which all three totals are positive.

    Weights start equal and are updated `iterations` times per indicator, favouring the sources closest to
    the mean. This takes a single aggregation regardless of the number of iterations.
    """
    log_ratios = checkpoint(
        quarterly_totals.where("khis > 0 AND datim > 0 AND ndw > 0").selectExpr(
            *REPORT_KEY,
            "fiscal_quarter",
            "khis",
            "ln(datim) - ln(khis) AS datim",
            "ln(ndw) - ln(khis) AS ndw",
        )
    )
    source_pairs = (("datim", "datim"), ("datim", "ndw"), ("ndw", "ndw"))
    fitted_weights = F.aggregate(
        F.array_repeat(F.lit(0), iterations),
        F.lit([1.0, 1.0, 1.0]),
        lambda acc, _: _update_source_weights(acc),
    )
    weight_columns = ["khis_weight", "datim_weight", "ndw_weight"]
    weights = (
        log_ratios.groupBy("indicator")
        .agg(
            *(
                F.expr(f"avg({left} * {right}) AS {left}_{right}")
                for left, right in source_pairs
            )
        )
        .select("indicator", fitted_weights.alias("w"))
        .selectExpr(
            "indicator",
            *(
                f"w[{i}] / (w[0] + w[1] + w[2]) AS {name}"
                for i, name in enumerate(weight_columns)
            ),
        )
    )
    return log_ratios.join(broadcast_if_small(weights), "indicator").selectExpr(
        *REPORT_KEY,
        "fiscal_quarter",
        "khis * exp(datim_weight * datim + ndw_weight * ndw) AS consensus",
        *weight_columns,
    )


def consensus_site_estimates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return a consensus estimate per indicator, site and quarter, with each source system's weight."""
    return estimate_consensus(quarterly_sums(Tables(spark, data_dir)))


def source_bias_regression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit log-log regressions of DATIM and warehouse counts on KHIS counts, per indicator and quarter.

    The regression is fitted to the log ratio and 1 is added to the slope. The fit is equivalent, but avoids
    catastrophic cancellation when the residual is small.
    """
    return (
        unpivot_against_khis(quarterly_sums(Tables(spark, data_dir)))
        .where("khis > 0 AND other > 0")
        .selectExpr("*", "ln(khis) AS x", "ln(other) - ln(khis) AS log_ratio")
        .groupBy("indicator", "fiscal_quarter", "compared")
        .agg(
            F.expr("count(*) AS sites"),
            F.expr("1 + regr_slope(log_ratio, x) AS slope"),
            F.expr("regr_intercept(log_ratio, x) AS intercept"),
            F.expr(
                "sqrt(greatest(var_pop(log_ratio) - regr_slope(log_ratio, x) * covar_pop(log_ratio, x), 0))"
            ).alias("residual_rms"),
            F.expr("exp(avg(log_ratio)) AS typical_ratio"),
            F.expr("min(khis) < max(khis) AS has_spread"),
        )
        .where("sites >= 3 AND has_spread")
        .drop("has_spread")
    )
