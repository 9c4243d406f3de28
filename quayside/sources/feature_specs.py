"""Read and write feature specs, which define a model's features, targets and vocabularies.

A spec is stored as one JSON document. ``x`` and ``y`` list the features and targets, and ``type_x``
and ``type_y`` group them by type, either as a list of names or as a mapping from name to vocabulary.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayside.schema import CLASSES, DELAY_CLASS, LATE_FLAG, TEXT_FEATURES, WEIGHT
from quayside.sources.documents import write_json_file

# Column types supported by the spec format.
BINARY = "binary"
FLOAT = "numeric_float"
INTEGER = "numeric_int"
INTEGER_CATEGORY = "categorical_int_w_vocab"
TEXT_CATEGORY = "categorical_str_w_vocab"
MULTICLASS = "multiclass"
FEATURE_TYPES = (BINARY, FLOAT, INTEGER, INTEGER_CATEGORY, TEXT_CATEGORY, "text")
TARGET_TYPES = (BINARY, MULTICLASS, "multilabel")

_TOKEN_LIST_TYPE = pa.list_(pa.string())
_COLUMN_STRUCT = pa.struct(
    {
        "role": "string",
        "column_pos": "int32",
        "column_name": "string",
        "kind": "string",
        "vocabulary": _TOKEN_LIST_TYPE,
    }
)
_VOCABULARY_STRUCT = pa.struct({"feature": "string", "tokens": _TOKEN_LIST_TYPE})
# Marks where vocabulary tokens are inserted in the JSON template.
_TOKENS_PLACEHOLDER = "\0"


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered features and targets with their types. Vocabularies are kept in a DataFrame of feature and token."""

    features: dict[str, str]
    targets: dict[str, str]
    classes: tuple[str, ...]
    vocabulary: DataFrame

    @classmethod
    def of_model_table(cls, vocabulary_df: DataFrame) -> "FeatureSpec":
        """Build the feature spec for the standard model table."""
        features = {WEIGHT: FLOAT, **dict.fromkeys(TEXT_FEATURES, TEXT_CATEGORY)}
        return cls(
            features,
            {LATE_FLAG: BINARY, DELAY_CLASS: MULTICLASS},
            CLASSES,
            vocabulary_df,
        )

    def features_of(self, *feature_types: str) -> list[str]:
        return [
            name
            for name, feature_type in self.features.items()
            if feature_type in feature_types
        ]


def get_spec_columns(spec: FeatureSpec) -> DataFrame:
    """Return one row per feature and target, with its vocabulary as an array sorted by token index."""
    column_structs = [
        F.struct(F.lit(name), F.lit(role), F.lit(position), F.lit(column_type))
        for role, column_types in (("x", spec.features), ("y", spec.targets))
        for position, (name, column_type) in enumerate(column_types.items())
    ]
    sorted_tokens = F.sort_array(F.collect_list(F.struct("token_index", "token")))[
        "token"
    ]
    tokens_df = spec.vocabulary.groupBy(F.col("feature").alias("column_name")).agg(
        sorted_tokens.alias("tokens")
    )
    column_type = F.col("kind")
    vocabulary = F.when(column_type == MULTICLASS, F.lit(list(spec.classes))).when(
        column_type.isin(INTEGER_CATEGORY, TEXT_CATEGORY),
        F.coalesce("tokens", F.array()),
    )
    return (
        spec.vocabulary.sparkSession.range(1, numPartitions=1)
        .select(
            F.inline(F.array(*column_structs)).alias(
                "column_name", "role", "column_pos", "kind"
            )
        )
        .join(tokens_df, "column_name", "left")
        .select(
            "column_name", "role", "column_pos", "kind", vocabulary.alias("vocabulary")
        )
    )


def _build_json_fragments(spec: FeatureSpec) -> list[str]:
    """Serialize the spec to a JSON template and split it at each vocabulary placeholder."""

    def build_type_entry(
        column_types: dict[str, str], column_type: str
    ) -> list[str] | dict[str, list[str]]:
        names = [name for name in column_types if column_types[name] == column_type]
        tokens_by_type = {
            INTEGER_CATEGORY: [_TOKENS_PLACEHOLDER],
            TEXT_CATEGORY: [_TOKENS_PLACEHOLDER],
            MULTICLASS: list(spec.classes),
        }
        return (
            dict.fromkeys(names, tokens_by_type[column_type])
            if column_type in tokens_by_type
            else names
        )

    document = {
        "x": list(spec.features),
        "y": list(spec.targets),
        "type_x": {
            column_type: build_type_entry(spec.features, column_type)
            for column_type in FEATURE_TYPES
        },
        "type_y": {
            column_type: build_type_entry(spec.targets, column_type)
            for column_type in TARGET_TYPES
        },
    }
    return json.dumps(document).split(json.dumps(_TOKENS_PLACEHOLDER))


def write_spec(spec: FeatureSpec, output_dir: str, period: str) -> str:
    """Write the spec to ``feature_spec_PERIOD.json`` in ``output_dir`` and return the file path.

    Each token gets its own line. Lines are sorted and written in parallel, so no task has to hold a full vocabulary.
    """
    spark = spec.vocabulary.sparkSession
    path = f"{output_dir}/feature_spec_{period}.json"
    integer_features = spec.features_of(INTEGER_CATEGORY)
    categorical_features = [*integer_features, *spec.features_of(TEXT_CATEGORY)]
    vocabulary_df = spec.vocabulary.where(F.col("feature").isin(categorical_features))
    first_index_df = vocabulary_df.groupBy("feature").agg(
        F.min("token_index").alias("first_index")
    )

    quoted_token = F.btrim(F.to_json(F.array("token")), F.lit("[]"))
    token_json = F.when(
        F.col("feature").isin(integer_features), F.col("token")
    ).otherwise(quoted_token)
    tokens_df = vocabulary_df.join(F.broadcast(first_index_df), "feature").select(
        (
            F.array_position(
                F.lit(categorical_features).cast("array<string>"), F.col("feature")
            )
            - 1
        ).alias("gap"),
        "token_index",
        F.concat(F.expr("IF(token_index = first_index, ' ', ',')"), token_json).alias(
            "line"
        ),
    )
    template_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(_build_json_fragments(spec))).alias("gap", "line")
    )
    lines_df = template_df.unionByName(tokens_df, allowMissingColumns=True).orderBy(
        "gap", F.asc_nulls_first("token_index")
    )
    write_json_file(lines_df.select("line"), path)
    return path


def _as_dict(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _as_string_list(values: object) -> list[str | None] | None:
    """JSON-encode the non-string, non-null elements of a list. Return None if ``values`` is not a list."""
    if not isinstance(values, list):
        return None
    return [
        (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )
        for value in values
    ]


def _extract_from_spec_json(
    extract: Callable[[dict], list | None], element_type: pa.StructType
) -> Column:
    """Extract an array of structs from ``spec_json``, treating anything but a JSON object as an empty object.

    Spark's built-in parsers silently return null for valid documents that exceed their limits. Python's
    parser has no size limit and raises an error if it runs out of memory.
    """

    def parse_document(text: str | None) -> dict:
        try:
            return _as_dict(json.loads(text or ""))
        except json.JSONDecodeError:
            return {}

    @F.arrow_udf(from_arrow_type(pa.list_(element_type)))
    def extract_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                pa.array(
                    [extract(parse_document(text.as_py()))], pa.list_(element_type)
                )
                for text in batch
            )

    return extract_udf(F.make_valid_utf8("spec_json"))


def _extract_columns(document: dict) -> list[tuple] | None:
    if not all(isinstance(document.get(role), list) for role in ("x", "y")):
        return None
    columns = []
    for role in ("x", "y"):
        metadata_by_name = {}
        for column_type, names in sorted(
            _as_dict(document.get(f"type_{role}")).items(), reverse=True
        ):
            metadata_by_name |= {
                name: (column_type, _as_string_list(_as_dict(names).get(name)))
                for name in _as_string_list(names) or _as_dict(names)
            }
        metadata_by_name.pop(None, None)
        for position, name in enumerate(_as_string_list(document[role])):
            columns.append(
                (role, position, name, *metadata_by_name.get(name, (None, None)))
            )
    return columns


def find_malformed_specs(specs_df: DataFrame) -> DataFrame:
    """Return the rows whose ``spec_json`` is not a JSON object with ``x`` and ``y`` arrays."""
    return specs_df.where(
        _extract_from_spec_json(_extract_columns, _COLUMN_STRUCT).isNull()
    )


def parse_specs(specs_df: DataFrame) -> DataFrame:
    """Explode each valid ``spec_json`` into one row per feature and target, keeping the other columns.

    If a name is listed under several types, the first type in alphabetical order is used.
    """
    return specs_df.select(
        "*", F.inline(_extract_from_spec_json(_extract_columns, _COLUMN_STRUCT))
    ).drop("spec_json")


def get_latest_spec(specs_df: DataFrame) -> DataFrame:
    return specs_df.orderBy(F.desc("data_period")).limit(1)


def extract_vocabulary(
    spec_df: DataFrame, feature_types: tuple[str, ...] = (TEXT_CATEGORY,)
) -> DataFrame:
    """Extract the vocabulary table from a single ``spec_json`` row. Duplicate tokens keep their first index."""

    def extract_token_lists(document: dict) -> list[tuple]:
        features_by_type = _as_dict(document.get("type_x"))
        return [
            (name, _as_string_list(tokens))
            for feature_type in feature_types
            for name, tokens in _as_dict(features_by_type.get(feature_type)).items()
        ]

    return (
        spec_df.select(
            F.inline(_extract_from_spec_json(extract_token_lists, _VOCABULARY_STRUCT))
        )
        .select("feature", F.posexplode("tokens").alias("position", "token"))
        .dropna()
        .groupBy("feature", "token")
        .agg((F.min("position") + 1).alias("token_index"))
    )


def read_spec(spark: SparkSession, path: str) -> FeatureSpec:
    """Read a spec from a JSON file. Only names, types and classes are collected; tokens stay distributed."""
    spec_df = spark.read.text(path, wholetext=True).toDF("spec_json")
    classes = F.when(F.col("kind") == MULTICLASS, F.col("vocabulary"))
    columns = parse_specs(spec_df).withColumn("vocabulary", classes).collect()
    if not columns:
        raise ValueError(f"{path} is not a feature specification")
    return FeatureSpec(
        features={
            column.column_name: column.kind for column in columns if column.role == "x"
        },
        targets={
            column.column_name: column.kind for column in columns if column.role == "y"
        },
        classes=next(
            (tuple(column.vocabulary) for column in columns if column.vocabulary), ()
        ),
        vocabulary=extract_vocabulary(spec_df, (INTEGER_CATEGORY, TEXT_CATEGORY)),
    )
