"""Parse the text files in training run directories (``EXPERIMENT/RUN/...``) into tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.cleaning import parse_decimal, parse_integer, strip
from quayside.schema import TABLE_SCHEMAS

# Default tag for the run name; some trackers use a different one.
NAME_TAG = "run_name"


def _parse_run_paths(run_files: DataFrame) -> DataFrame:
    """Split paths into experiment ID, run ID and a run-relative ``inner_path``, dropping files outside a run."""
    segments = F.split("file_path", "/", 3)
    path_cols = ("experiment_id", "run_id", "inner_path")
    parsed_df = run_files.withColumns(
        {name: F.get(segments, index) for index, name in enumerate(path_cols)}
    )
    return parsed_df.filter(F.col("inner_path").isNotNull())


def parse_metric_lines(run_files: DataFrame) -> DataFrame:
    """Parse non-empty metric file lines. ``is_point`` marks valid ``ts value step`` lines; ``nan`` becomes null."""
    ts, value, step = (F.get("fields", index) for index in range(3))
    has_value = F.col("metric_value").isNotNull() | (value == "nan")
    is_point = (
        (F.size("fields") == 3)
        & F.col("ts").isNotNull()
        & F.col("step").isNotNull()
        & has_value
    )
    return (
        _parse_run_paths(
            run_files.filter(F.col("file_path").rlike(r"\A[^/]+/[^/]+/metrics/[^/]+\z"))
        )
        .withColumn("line", F.explode(F.split("file_text", r"\r?\n")))
        .filter(F.col("line") != "")
        .withColumn("fields", F.split("line", " "))
        .withColumns(
            {
                "metric": F.substring_index("inner_path", "/", -1),
                "ts": parse_integer(ts, "bigint"),
                "metric_value": parse_decimal(value),
                "step": parse_integer(step, "int"),
            }
        )
        .select(
            "file_path",
            "line",
            *TABLE_SCHEMAS["run_metrics"],
            is_point.alias("is_point"),
        )
    )


def extract_metric_points(lines: DataFrame) -> DataFrame:
    """Return the valid points from :func:`parse_metric_lines` in the metrics table schema."""
    return lines.filter("is_point").select(*TABLE_SCHEMAS["run_metrics"])


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines from :func:`parse_metric_lines` with their file paths."""
    return lines.filter("NOT is_point").select("file_path", "line")


def _is_parameter() -> Column:
    return F.col("inner_path").rlike(r"\Aparams/[^/]*\z")


def _parameter_struct() -> Column:
    name = F.substring_index("inner_path", "/", -1)
    return F.struct(name.alias("param_name"), F.col("file_text").alias("param_value"))


def parameters(run_files: DataFrame) -> DataFrame:
    """Return one row per parameter file, with its raw text as the value."""
    param_files = (
        _parse_run_paths(run_files)
        .filter(_is_parameter())
        .withColumn("parameter", _parameter_struct())
    )
    return param_files.select("experiment_id", "run_id", "parameter.*")


def _select_entries(run_files: DataFrame, *kinds: str) -> DataFrame:
    entry_files = _parse_run_paths(run_files).filter(
        F.col("inner_path").rlike(rf"\A({'|'.join(kinds)})/[^/]*\z")
    )
    kind, name = (F.substring_index("inner_path", "/", count) for count in (1, -1))
    return entry_files.withColumns(
        {"entry_kind": kind, "entry_name": name, "entry_text": F.col("file_text")}
    )


def extract_tags(run_files: DataFrame) -> DataFrame:
    """Return one row per tag file, with its raw text as the value."""
    tag_files = _select_entries(run_files, "tags")
    return tag_files.selectExpr(
        "experiment_id", "run_id", "entry_name AS tag_name", "entry_text AS tag_value"
    )


def extract_entries(run_files: DataFrame, name_tag: str = NAME_TAG) -> DataFrame:
    """Return every parameter, tag and metric file with its text and run name, plus ``n_points`` for metric files."""
    point_counts = (
        parse_metric_lines(run_files)
        .groupBy("file_path")
        .agg(F.count_if("is_point").alias("n_points"))
    )
    run_names = (
        extract_tags(run_files)
        .filter(F.col("tag_name") == name_tag)
        .withColumnRenamed("tag_value", "run_name")
    )
    n_points = F.when(F.col("entry_kind") == "metrics", F.zeroifnull("n_points")).alias(
        "n_points"
    )
    return (
        _select_entries(run_files, "params", "tags", "metrics")
        .join(point_counts, "file_path", "left")
        .join(run_names, ["experiment_id", "run_id"], "left")
        .select(
            "experiment_id",
            "run_id",
            "entry_kind",
            "entry_name",
            "entry_text",
            n_points,
            "run_name",
        )
    )


def _file_text_at(inner_path: str) -> Column:
    return F.when(F.col("inner_path") == inner_path, F.col("file_text"))


def _extract_meta_field(name: str) -> Column:
    matches = F.regexp_extract_all(
        _file_text_at("meta.yaml"), F.lit(rf"(?:\A|\n){name}: ([^\n]*)")
    )
    return strip(F.get(matches, 0))


def build_run_catalog(run_files: DataFrame, name_tag: str = NAME_TAG) -> DataFrame:
    """Return one row per run with its name, status, duration and parameters. Missing fields are null.

    Fields are extracted before the shuffle, so metric and artifact contents are never shuffled.
    """
    return (
        _parse_run_paths(run_files)
        .groupBy("experiment_id", "run_id")
        .agg(
            F.max(_file_text_at(f"tags/{name_tag}")).alias("run_name"),
            F.max(parse_integer(_extract_meta_field("status"), "int")).alias("status"),
            F.max(_extract_meta_field("lifecycle_stage")).alias("lifecycle_stage"),
            F.max(parse_integer(_extract_meta_field("start_time"), "bigint")).alias(
                "start_time"
            ),
            F.max(parse_integer(_extract_meta_field("end_time"), "bigint")).alias(
                "end_time"
            ),
            F.sort_array(
                F.collect_list(F.when(_is_parameter(), _parameter_struct()))
            ).alias("params"),
        )
        .selectExpr(
            "* EXCEPT (params)",
            "try_subtract(end_time, start_time) AS duration_ms",
            "params",
        )
    )
