"""Prediction of discordant treatment counts, so that at-risk sites can be contacted before they report."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.operators.concordance import monthly_sums
from tritally.presets import TX_CURR
from tritally.session import checkpoint, new_scratch_path
from tritally.sources.tables import DataDir, Tables

# Clip gaps at twice the discordance threshold so that outliers, such as a tenfold typo, do not dominate.
_GAP_CAP = 0.2
# Fast decay captures recent under-reporting; slow decay captures the site's long-term behaviour.
_MONTHLY_DECAYS = (0.3, 0.8)
# The features are highly correlated; this strength gave the best ranking on held-out training months.
_REGULARISATION = 0.5


def _ewma_sql(value_sql: str, decay: float) -> str:
    weight = f"pow({decay}D, month - past.month)"
    weighted_sum, total_weight = (
        f"aggregate(history, 0D, (sum, past) -> sum + {x})"
        for x in (f"{weight} * {value_sql}", weight)
    )
    return f"try_divide({weighted_sum}, {total_weight})"


def build_risk_examples(monthly_totals: DataFrame) -> DataFrame:
    """Build examples from one indicator's `monthly_sums` with non-null `discordant`; `features` use only prior months."""
    history_window = (
        Window.partitionBy("site_code")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    directions = ("greatest(-past.gap, 0)", "greatest(past.gap, 0)")
    features = [
        *(
            _ewma_sql(direction, decay)
            for direction in directions
            for decay in _MONTHLY_DECAYS
        ),
        "discordance_rate",
        "typical_gap",
        "ln(1 + least(greatest(typical_size, 0), 1e9))",
        "1 / (1 + size(history))",
    ]
    vector = array_to_vector(
        F.array(*(F.expr(f"coalesce({feature}, 0D)") for feature in features))
    )
    return (
        monthly_totals.where("discordant IS NOT NULL")
        .withColumn(
            "gap",
            F.expr(
                f"greatest(least((ndw - khis) / greatest(abs(khis), 1), {_GAP_CAP}), -{_GAP_CAP})"
            ),
        )
        .withColumns(
            {
                "history": F.collect_list(F.struct("month", "gap")).over(
                    history_window
                ),
                "discordance_rate": F.avg(F.col("discordant").cast("double")).over(
                    history_window
                ),
                "typical_gap": F.percentile(F.abs("gap"), 0.5).over(history_window),
                "typical_size": F.percentile("khis", 0.5).over(history_window),
            }
        )
        .select("site_code", "period_code", "discordant", vector.alias("features"))
    )


def train_risk_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression to `build_risk_examples` output and save it to `path`, which must not exist."""
    labelled = examples.withColumn("label", F.col("discordant").cast("double"))
    LogisticRegression(family="binomial", regParam=_REGULARISATION).fit(labelled).save(
        path
    )


def score_risk(examples: DataFrame, path: str) -> DataFrame:
    """Predict each example's `risk` of discordance using the model saved at `path`."""
    risk = F.round(vector_to_array(F.col("probability"))[1], 6).alias("risk")
    return (
        LogisticRegressionModel.load(path)
        .transform(examples)
        .select(*examples.drop("features").columns, risk)
    )


def discordance_risk_model(
    spark: SparkSession, data_dir: DataDir, trained_until: str = "202406"
) -> DataFrame:
    """Return the predicted risk and actual outcome for each site and month after `trained_until`."""
    examples = checkpoint(
        build_risk_examples(monthly_sums(Tables(spark, data_dir), [TX_CURR]))
    )
    is_train = F.col("period_code") <= trained_until
    train_examples = examples.where(is_train)
    test_examples = examples.where(~is_train)

    num_train, num_discordant = train_examples.agg(
        F.count("*"), F.count_if("discordant")
    ).first()
    if num_discordant in (0, num_train):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return test_examples.drop("features").withColumn(
            "risk", F.lit((num_discordant + 1) / (num_train + 2))
        )
    path = new_scratch_path(spark, "risk-model")
    train_risk_model(train_examples, path)
    return score_risk(test_examples, path)
