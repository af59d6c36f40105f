"""Age and sex disaggregation of KHIS treatment totals by iterative proportional fitting (raking).

KHIS has the authoritative total for each site and DATIM has the breakdown. Each quarter's site-by-combo table
is scaled alternately to DATIM's overall distribution and to the sites' KHIS totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.periods import fiscal_quarter_code, quarter_number
from tritally.operators.concordance import quarterly_sums
from tritally.operators.indicators import select_site_values
from tritally.operators.master import COMBO_KEY, labelled_combos
from tritally.operators.relations import fits_broadcast
from tritally.presets import ALL_PERIOD_RULES, DATIM, KHIS, TX_CURR, rules_of
from tritally.session import checkpoint
from tritally.sources.tables import DataDir, Tables

_SITE_MARGIN_KEY = ["fiscal_quarter", "site_code"]
_COMBO_MARGIN_KEY = ["fiscal_quarter", "combo_name"]
_CHECKPOINT_INTERVAL = 4


def build_seed_cells(tables: Tables) -> DataFrame:
    """Return positive DATIM treatment counts as `seed`, for sites with a positive KHIS `site_target`."""
    rules = [rule for rule in ALL_PERIOD_RULES if rule.indicator == TX_CURR]
    targets = quarterly_sums(tables, rules_of(rules, KHIS)).selectExpr(
        *_SITE_MARGIN_KEY, "khis AS site_target"
    )
    grain = {
        "period_code": F.col("period_code"),
        "category_combo": F.col("category_combo"),
    }
    return (
        select_site_values(tables, rules_of(rules, DATIM), **grain)
        .join(labelled_combos(tables).where("combo_name IS NOT NULL"), COMBO_KEY)
        .withColumn(
            "fiscal_quarter", fiscal_quarter_code(quarter_number("period_code"))
        )
        .groupBy(*_SITE_MARGIN_KEY, "combo_name")
        .agg(F.sum("value").alias("seed"))
        .join(targets, _SITE_MARGIN_KEY)
        .where("seed > 0 AND site_target > 0")
    )


def fit_margins(cells: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute `fitted` for each cell from `build_seed_cells`, scaling by combo and then by site in each iteration.

    A fitted value is its seed times a combo factor and a site factor, and the site factor is derived from the
    combo factors, so only those need updating. The cells stay cached and partitioned by site, and each
    iteration shuffles only one partial sum per task and combo.
    """
    cells = checkpoint(cells)
    site_window = Window.partitionBy(*_SITE_MARGIN_KEY)
    quarter_window = Window.partitionBy("fiscal_quarter")
    num_partitions = max(
        cells.rdd.getNumPartitions(), cells.sparkSession.sparkContext.defaultParallelism
    )
    cells_by_site = (
        cells.repartition(num_partitions, *_SITE_MARGIN_KEY)
        .sortWithinPartitions(*_SITE_MARGIN_KEY)
        .persist()
    )
    scaled = F.expr("seed * factor")
    fitted = scaled * F.col("site_target") / F.sum(scaled).over(site_window)
    try:
        # The seeds already follow DATIM's distribution, so all combos start with the same factor.
        combo_factors = checkpoint(
            cells_by_site.withColumn("factor", F.lit(1.0))
            .withColumn("fitted", fitted)
            .groupBy(*_COMBO_MARGIN_KEY, "factor")
            .agg(F.sum("seed").alias("seed"), F.sum("fitted").alias("fitted"))
            .withColumn(
                "target",
                F.col("seed")
                / F.sum("seed").over(quarter_window)
                * F.sum("fitted").over(quarter_window),
            )
            .select(*_COMBO_MARGIN_KEY, "target", "factor")
        )
        maybe_broadcast = (
            F.broadcast if fits_broadcast(combo_factors) else lambda df: df
        )
        for iteration in range(2, iterations + 1):
            combo_factors = (
                cells_by_site.join(maybe_broadcast(combo_factors), _COMBO_MARGIN_KEY)
                .withColumn("fitted", fitted)
                .groupBy(*_COMBO_MARGIN_KEY)
                .agg(
                    F.expr("max(target) AS target"),
                    F.expr("max(factor * target) / sum(fitted) AS factor"),
                )
            )
            if iteration == iterations or iteration % _CHECKPOINT_INTERVAL == 0:
                combo_factors = checkpoint(combo_factors)
    finally:
        cells_by_site.unpersist()
    return cells.join(maybe_broadcast(combo_factors), _COMBO_MARGIN_KEY).select(
        *_SITE_MARGIN_KEY, "combo_name", "seed", fitted.alias("fitted")
    )


def age_sex_raking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Disaggregate each site's KHIS treatment total by age and sex, preserving DATIM's overall distribution."""
    return fit_margins(build_seed_cells(Tables(spark, data_dir)))
