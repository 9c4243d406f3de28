"""Vocabularies of categorical features, stored as tables of (feature, token, token_index).

Indexes are 1-based. Index 0 is reserved for out-of-vocabulary values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cleaning import null_to_unknown
from quayside.operators.ordering import running_count, with_running_aggregates
from quayside.schema import TEXT_FEATURES, UNKNOWN_TOKEN
from quayside.session import cached
from quayside.sources.tables import write_table
from quayside.workspace import new_scratch_path


def create_feature_names_df(
    spark: SparkSession, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Create one row per feature, so that reports include features with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )


def unpivot_feature_tokens(
    df: DataFrame, *id_columns: str, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Unpivot text features into (feature, token) rows, replacing nulls with ``UNKNOWN_TOKEN``."""
    return df.unpivot(list(id_columns), list(features), "feature", "token").withColumn(
        "token", null_to_unknown("token")
    )


def count_tokens(df: DataFrame, features: Sequence[str] = TEXT_FEATURES) -> DataFrame:
    """Count rows per feature and token as ``n_rows``. ``UNKNOWN_TOKEN`` is included even if its count is 0."""
    unknown_tokens = create_feature_names_df(df.sparkSession, features).select(
        "feature", F.lit(UNKNOWN_TOKEN), F.lit(0)
    )
    occurrences = unpivot_feature_tokens(df, features=features).withColumn(
        "n_rows", F.lit(1)
    )
    return (
        occurrences.union(unknown_tokens)
        .groupBy("feature", "token")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _index_and_store_vocabulary(
    counts: DataFrame, order_by: Sequence[str], path: str | None
) -> DataFrame:
    with cached(counts):
        indexed_df = with_running_aggregates(
            counts, {"place": running_count()}, by=["feature"], order=order_by
        )
        columns = (
            "feature",
            "string(token) AS token",
            "int(place) AS token_index",
            "n_rows",
        )
        return write_table(
            indexed_df.selectExpr(*columns),
            path or new_scratch_path(counts.sparkSession, "vocabulary"),
        )


def build_text_vocabulary(df: DataFrame, path: str | None = None) -> DataFrame:
    """Index the tokens in code point order, with ``UNKNOWN_TOKEN`` first if it never occurs.

    The table is written to ``path``, which defaults to a location in the shared scratch directory.
    """
    counts = count_tokens(df).withColumn("occurs", F.col("n_rows") > 0)
    return _index_and_store_vocabulary(counts, ["occurs", "token"], path)


def build_integer_vocabulary(
    df: DataFrame, features: Sequence[str], path: str | None = None
) -> DataFrame:
    """Like :func:`build_text_vocabulary` for integers: sorted numerically, stored as strings, without ``UNKNOWN_TOKEN``."""
    values = df.unpivot([], list(features), "feature", "token").dropna()
    counts = values.groupBy("feature", "token").agg(F.count("*").alias("n_rows"))
    return _index_and_store_vocabulary(counts, ["token"], path)


def vocabulary_sizes(
    vocabulary: DataFrame, features: Sequence[str] = TEXT_FEATURES
) -> dict[str, int]:
    """Return each feature's vocabulary size, including the out-of-vocabulary index."""
    filtered_vocabulary = vocabulary.filter(F.col("feature").isin(*features))
    max_indexes = dict(
        filtered_vocabulary.groupBy("feature").agg(F.max("token_index")).collect()
    )
    return {feature: max_indexes.get(feature, 0) + 1 for feature in features}


def embedding_width(vocab_size: Column | str) -> Column:
    return F.floor(F.sqrt(vocab_size)).cast("int")


def embedding_sizes(df: DataFrame, n_numeric_features: int = 1) -> DataFrame:
    """Compute vocabulary size, embedding width and parameter count per feature, plus the model's input width."""
    sizes = (
        count_tokens(df)
        .groupBy("feature")
        .agg(F.count("*").alias("n_tokens"), (F.count("*") + 1).alias("vocab_size"))
        .withColumn("embedding_width", embedding_width("vocab_size"))
        .withColumn("n_parameters", F.col("vocab_size") * F.col("embedding_width"))
    )
    return sizes.agg(
        F.collect_list(F.struct(*sizes.columns)).alias("features"),
        (F.sum("embedding_width") + n_numeric_features)
        .cast("int")
        .alias("input_width"),
    ).select(F.inline("features"), "input_width")


def estimate_vocabulary_sizes(df: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct tokens per feature, for each year and for ``all``, in one pass with about 1% error.

    The yearly HyperLogLog sketches are merged for the total. Tokens are hashed first because the
    sketch ignores empty strings.
    """
    sketches = [
        F.hll_sketch_agg(F.xxhash64(null_to_unknown(name)), log2_registers).alias(name)
        for name in TEXT_FEATURES
    ]
    return (
        df.groupBy(F.floor(F.col("report_month") / 100).cast("string").alias("year"))
        .agg(F.count("*").alias("n_rows"), *sketches)
        .unpivot(["year", "n_rows"], list(TEXT_FEATURES), "feature", "sketch")
        .withColumn("data_year", F.explode(F.array("year", F.lit("all"))))
        .groupBy("feature", "data_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_tokens"),
        )
    )


def compute_unseen_rates(df: DataFrame, first_new_month: int) -> DataFrame:
    """Compute the rate of values not seen before ``first_new_month``, per feature and month from then on."""
    month = F.col("report_month")
    # Group all earlier months under null, so each token has at most one count per new month plus one historical count.
    monthly_counts = (
        unpivot_feature_tokens(
            df.withColumn("report_month", F.when(month >= first_new_month, month)),
            "report_month",
        )
        .groupBy("feature", "token", "report_month")
        .agg(F.count("*").alias("n_rows"))
    )
    is_unseen = ~F.col("known")
    return (
        monthly_counts.groupBy("feature", "token")
        .agg(
            (F.bool_or(month.isNull()) | (F.col("token") == UNKNOWN_TOKEN)).alias(
                "known"
            ),
            F.collect_list(F.when(month.isNotNull(), F.struct(month, "n_rows"))).alias(
                "months"
            ),
        )
        .select("feature", "known", F.inline("months"))
        .groupBy("feature", "report_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(is_unseen, F.col("n_rows")).otherwise(0)).alias("n_unseen"),
            F.count_if(is_unseen).alias("n_unseen_tokens"),
        )
        .withColumn("unseen_share", F.col("n_unseen") / F.col("n_rows"))
    )


def compare_vocabularies(
    old_vocabulary: DataFrame, new_vocabulary: DataFrame
) -> DataFrame:
    """Return every token in either vocabulary with its old index, new index and status (added, dropped or kept)."""
    status = (
        F.when(F.col("old_index").isNull(), "added")
        .when(F.col("new_index").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        old_vocabulary.select(
            "feature", "token", F.col("token_index").alias("old_index")
        )
        .join(
            new_vocabulary.withColumnRenamed("token_index", "new_index"),
            ["feature", "token"],
            "full",
        )
        .select(
            "feature",
            "token",
            "old_index",
            "new_index",
            status.alias("status"),
            "n_rows",
        )
        .fillna({"n_rows": 0})
    )


def unknown_token_report(instances: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the instances with a null or out-of-vocabulary token for each text feature."""
    counts = (
        instances.unpivot([], list(TEXT_FEATURES), "feature", "token")
        .groupBy("feature", "token")
        .agg(F.count("*").alias("n"))
        .join(
            vocabulary.select("feature", "token").withColumn("listed", F.lit(True)),
            ["feature", "token"],
            "left",
        )
        .unionByName(
            create_feature_names_df(instances.sparkSession).withColumn("n", F.lit(0)),
            allowMissingColumns=True,
        )
    )
    is_present = F.col("token").isNotNull()
    is_unknown = is_present & F.col("listed").isNull()

    def count_instances(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return counts.groupBy("feature").agg(
        count_instances(is_present).alias("n_given"),
        count_instances(~is_present).alias("n_absent"),
        count_instances(is_unknown).alias("n_unknown"),
        F.count_if(is_unknown).alias("n_unknown_distinct"),
        F.try_divide(count_instances(is_unknown), count_instances(is_present)).alias(
            "unknown_share"
        ),
        F.min(F.when(is_unknown, F.struct(-F.col("n"), "token")))["token"].alias(
            "top_unknown"
        ),
    )
