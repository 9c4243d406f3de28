"""Train, validation and test splits. Each adds the column ``split_name``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.lots import random_hash
from quayside.functions.ratios import integer_divide, widen_count
from quayside.operators.encoding import impute_features
from quayside.operators.lot_cuts import (
    Histogram,
    Stratum,
    build_quota_filters,
    compute_stratum_histograms,
)
from quayside.operators.ordering import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from quayside.schema import DELAY_CLASS, FEATURES, LATE_FLAG, SEED

SPLIT_COLUMN = "split_name"
TRAIN, VAL, TEST = "train", "val", "test"


def in_split(*names: str) -> Column:
    return F.col(SPLIT_COLUMN).isin(*names)


def split_sizes(df: DataFrame) -> dict[str, int]:
    return dict.fromkeys((TRAIN, VAL, TEST), 0) | dict(
        df.groupBy(SPLIT_COLUMN).count().collect()
    )


@dataclass(frozen=True)
class PredefinedSplit:
    """Use the existing split assignment, for example from a split by bill."""

    def assign(self, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        if SPLIT_COLUMN not in df.columns:
            raise ValueError(
                f"the table has no column {SPLIT_COLUMN} to take its split from"
            )
        return df


@dataclass(frozen=True)
class MonthSplit:
    """Train on the months before ``val_month``, validate on it and test on ``test_month``."""

    val_month: int = 202206
    test_month: int = 202207

    def __post_init__(self) -> None:
        if self.test_month <= self.val_month:
            raise ValueError("the test month must come after the validation month")

    def is_training(self) -> Column:
        return F.col("report_month") < self.val_month

    def assign(self, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Assign splits by report month, dropping rows whose month belongs to no split."""
        month = F.col("report_month")
        split_name = (
            F.when(self.is_training(), TRAIN)
            .when(month == self.val_month, VAL)
            .otherwise(TEST)
        )
        return df.filter(
            (month <= self.val_month) | (month == self.test_month)
        ).withColumn(SPLIT_COLUMN, split_name)


@dataclass(frozen=True)
class RandomSplit:
    """A seeded, two-stage random split with exact sizes.

    ``kept_pct`` percent of the rows, rounded down, form the train/validation pool and the rest form the
    test set. ``train_pct`` percent of the pool goes to training and the rest to validation. At both stages
    every value of ``stratify``, including null, contributes proportionally, rounded down or up.
    """

    kept_pct: int
    train_pct: int = 100
    stratify: str | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (0 <= self.kept_pct <= 100 and 0 <= self.train_pct <= 100):
            raise ValueError("split percentages must lie between 0 and 100")

    def assign(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Assign splits by hashing the unique ``key``; each stratum's lowest hashes go to train and validation.

        With few strata, hash thresholds are found from histograms, which avoids sorting or
        shuffling the rows. With many strata, rows are ranked within each stratum.
        """
        stratum = F.col(self.stratify).cast("string") if self.stratify else F.lit("")
        hashed_df = df.withColumns(
            {"stratum": stratum, "lot": random_hash(key, self.seed, "split")}
        )
        histograms = compute_stratum_histograms(hashed_df)
        assigned_df = (
            self._by_rank(hashed_df)
            if histograms is None
            else self._by_threshold(hashed_df, histograms)
        )
        return assigned_df.select(*df.drop(SPLIT_COLUMN).columns, SPLIT_COLUMN)

    def _by_threshold(
        self, hashed_df: DataFrame, histograms: Mapping[Stratum, Histogram]
    ) -> DataFrame:
        pool_sizes = _allocate_quotas(
            [sum(histogram.values()) for histogram in histograms.values()],
            self.kept_pct,
        )
        quotas = {
            TRAIN: list(zip(histograms, _allocate_quotas(pool_sizes, self.train_pct))),
            VAL: list(zip(histograms, pool_sizes)),
        }
        quota_filters = build_quota_filters(
            hashed_df, histograms, quotas[TRAIN] + quotas[VAL]
        )
        split_exprs = (
            F.when(quota_filters[quota], name)
            for name in (TRAIN, VAL)
            for quota in quotas[name]
        )
        return hashed_df.withColumn(SPLIT_COLUMN, F.coalesce(*split_exprs, F.lit(TEST)))

    def _by_rank(self, hashed_df: DataFrame) -> DataFrame:
        """Assign splits by rank within each stratum, computing the quotas of :func:`_allocate_quotas` in Spark."""
        n_rows = hashed_df.count()
        n_train_val = n_rows * self.kept_pct // 100
        n_train = n_train_val * self.train_pct // 100

        def cumulative_train_val_quota(cumulative_count: Column) -> Column:
            return integer_divide(widen_count(cumulative_count) * n_train_val, n_rows)

        def cumulative_train_quota(cumulative_count: Column) -> Column:
            return integer_divide(
                widen_count(cumulative_train_val_quota(cumulative_count)) * n_train,
                max(n_train_val, 1),
            )

        strata = hashed_df.groupBy("stratum").agg(
            F.count("*").alias("size"), F.lit(True).alias("all_strata")
        )
        end = F.col("end")
        start = end - F.col("size")
        quotas = with_running_aggregates(
            strata, {"end": running_sum("size")}, by=["all_strata"], order=["stratum"]
        ).select(
            F.col("stratum").alias("quota_stratum"),
            (cumulative_train_quota(end) - cumulative_train_quota(start)).alias(
                "n_train"
            ),
            (cumulative_train_val_quota(end) - cumulative_train_val_quota(start)).alias(
                "n_kept"
            ),
        )
        rank = F.col("lot_rank")
        split_name = (
            F.when(rank <= F.col("n_train"), TRAIN)
            .when(rank <= F.col("n_kept"), VAL)
            .otherwise(TEST)
        )
        ranked_df = with_running_aggregates(
            hashed_df, {"lot_rank": running_count()}, by=["stratum"], order=["lot"]
        )
        return ranked_df.join(
            quotas, F.col("stratum").eqNullSafe(F.col("quota_stratum"))
        ).withColumn(SPLIT_COLUMN, split_name)


SplitPolicy = RandomSplit | MonthSplit | PredefinedSplit

RELEASE_SPLIT = RandomSplit(99, stratify=DELAY_CLASS)
THREE_WAY_BY_CLASS = RandomSplit(90, 90, stratify=DELAY_CLASS)
THREE_WAY_BY_FLAG = RandomSplit(90, 90, stratify=LATE_FLAG)
UNSTRATIFIED = RandomSplit(80, 85)
LATEST_MONTHS = MonthSplit()
POLICIES = {
    "release": RELEASE_SPLIT,
    "by_class": THREE_WAY_BY_CLASS,
    "by_flag": THREE_WAY_BY_FLAG,
    "unstratified": UNSTRATIFIED,
    "by_month": LATEST_MONTHS,
}


def count_leaked_rows(
    df: DataFrame, policies: Mapping[str, SplitPolicy], key: Sequence[str]
) -> DataFrame:
    """Count held-out rows that match a training row on every feature, per policy and split.

    Containers on the same bill often have identical features. A model can memorise these duplicates,
    so their share indicates how much leakage inflates the evaluation metrics.
    """
    assigned_dfs = (
        policy.assign(df, key).withColumn("policy", F.lit(name))
        for name, policy in policies.items()
    )
    return (
        impute_features(reduce(DataFrame.unionByName, assigned_dfs))
        .groupBy("policy", *FEATURES)
        .agg(*(F.count_if(in_split(name)).alias(name) for name in (TRAIN, VAL, TEST)))
        .unpivot(["policy", TRAIN], [VAL, TEST], SPLIT_COLUMN, "n")
        .groupBy("policy", SPLIT_COLUMN)
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr(f"sum(IF({TRAIN} > 0, n, 0))").alias("n_twins"),
        )
        .withColumn("twin_share", F.try_divide("n_twins", "n_rows"))
    )


def _allocate_quotas(sizes: Sequence[int], percent: int) -> list[int]:
    """Allocate ``percent`` of all rows in proportion to ``sizes``. Cumulative rounding keeps the total exact."""
    total = sum(sizes)
    target_total = total * percent // 100
    quotas, cumulative_count = [], 0
    for size in sizes:
        cumulative_count += size
        quotas.append(cumulative_count * target_total // max(total, 1) - sum(quotas))
    return quotas
