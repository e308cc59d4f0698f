"""Bootstrap confidence intervals for a model's test RMSE."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when, xxhash64

from halfstar.functions.draws import seeded_uniform, uniform_to_poisson
from halfstar.parameters import SEED
from halfstar.sources.tables import RATING_KEY_COLUMNS

INTERVAL_RESAMPLES = 200
CONFIDENCE_LEVEL = 0.95

# With fewer residuals than this, a percentile interval is too unreliable to report.
MIN_RESIDUALS = 100


def bootstrap_rmse_interval(
    residuals: DataFrame,
    n_resamples: int = INTERVAL_RESAMPLES,
    confidence: float = CONFIDENCE_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Return the RMSE of the non-null ``residual`` values, with bootstrap confidence bounds ``low`` and ``high``.

    Uses the Poisson bootstrap (Chamandy et al. 2012): each row gets a Poisson-distributed weight in each resample, so
    all resamples are aggregated in a single pass and only their totals are shuffled. Replicate 0 is the original data.
    """
    replicates = (
        residuals.filter("residual IS NOT NULL")
        .select(
            xxhash64(*RATING_KEY_COLUMNS).alias("row_key"),
            expr("residual * residual AS square"),
        )
        .withColumn("replicate", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("uniform", seeded_uniform(seed, "row_key", "replicate"))
        .withColumn(
            "times",
            when(col("replicate") == 0, 1).otherwise(uniform_to_poisson("uniform")),
        )
        .groupBy("replicate")
        .agg(
            F.sum("times").alias("n"),
            expr("sqrt(try_divide(sum(times * square), sum(times))) AS rmse"),
        )
    )
    tail_prob = (1 - confidence) / 2
    return (
        replicates.selectExpr(
            "coalesce(max(if(replicate = 0, n, NULL)), 0) AS n_scored",
            "max(if(replicate = 0, rmse, NULL)) AS rmse",
            f"percentile(if(replicate > 0, rmse, NULL), array({tail_prob}D, {1 - tail_prob}D)) AS ends",
        )
        .withColumn(
            "ends", expr(f"if(n_scored >= {MIN_RESIDUALS} AND rmse > 0, ends, NULL)")
        )
        .selectExpr("n_scored", "rmse", "ends[0] AS low", "ends[1] AS high")
    )
