"""Bootstrap estimates of the sampling error in each segment's mean lift."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, percentile, sequence, stddev_samp

from peerlift.analysis.lift_reports import customer_lift

RESAMPLES_PER_TASK = 125


def bootstrap_lift(
    attribution: DataFrame, num_resamples: int = 1_000, seed: int = 42
) -> DataFrame:
    """Estimate each segment's mean incremental rides per customer, with a standard error and 95% confidence interval.

    Sampling n customers with replacement is equivalent to a multinomial draw over the distinct lift values, so
    resampling uses a frequency table. The table stays small: a trillion rides allow fewer than 1.5 million distinct
    whole-number values. Samples depend only on the seed and the frequency table, so results are reproducible.
    """

    def resample(key: tuple[int, int], frequencies: pd.DataFrame) -> pd.DataFrame:
        cluster, batch_start = map(int, key)
        lifts, counts = (
            frequencies.sort_values("incremental_rides")[["incremental_rides", "count"]]
            .to_numpy()
            .T
        )
        num_customers = counts.sum()
        rng = np.random.default_rng([seed, cluster % 2**64, batch_start])
        resample_ids = range(
            batch_start, min(batch_start + RESAMPLES_PER_TASK, num_resamples)
        )
        means = [
            rng.multinomial(num_customers, counts / num_customers)
            @ lifts
            / num_customers
            for _ in resample_ids
        ]
        segment = {
            "assigned_cluster": cluster,
            "customers": num_customers,
            "mean_lift": counts @ lifts / num_customers,
        }
        return pd.DataFrame({**segment, "mean": means})

    customer_lifts = customer_lift(attribution).dropna(subset="incremental_rides")
    batch_starts = explode(
        sequence(lit(0), lit(num_resamples - 1), lit(RESAMPLES_PER_TASK))
    )
    return (
        customer_lifts.groupBy("assigned_cluster", "incremental_rides")
        .count()
        .withColumn("first", batch_starts)
        .groupBy("assigned_cluster", "first")
        .applyInPandas(
            resample,
            "assigned_cluster bigint, customers bigint, mean_lift double, mean double",
        )
        .groupBy("assigned_cluster", "customers", "mean_lift")
        .agg(
            stddev_samp("mean").alias("standard_error"),
            percentile("mean", 0.025).alias("lift_low"),
            percentile("mean", 0.975).alias("lift_high"),
        )
    )
