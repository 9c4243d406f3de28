"""Audit replicas of WARC files with Merkle trees.

Each replica is hashed once, in place. A leaf covers the records that start in a fixed offset range,
and each internal node covers a fixed number of such ranges, so a given node represents the same
byte range in every replica. An audit compares the roots and descends only into subtrees that differ.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.ratios import integer_divide
from quayside.llm.warc import RANGE_BYTES, read_segments
from quayside.operators.lookup import broadcast_if_small
from quayside.sources.tables import write_table
from quayside.workspace import materialize, scratch_space

# Tree shape: bytes per leaf, followed by the fan-out at each level. A root covers 64 TiB.
LEVEL_SPANS = (64 * 1024, 32, 32, 1 << 20)
ROOT_LEVEL = len(LEVEL_SPANS) - 1

_NODE_SCHEMA = "archive string, node bigint, sha256 string, level int"


class FixityIndex(NamedTuple):
    """A replica's hashed segments and the nodes of one Merkle tree per file, partitioned by ``level``."""

    segments: DataFrame
    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FixityIndex":
        return cls(
            spark.read.parquet(f"{path}/segments"),
            spark.read.schema(_NODE_SCHEMA).parquet(f"{path}/nodes"),
        )

    def level(self, level: int) -> DataFrame:
        return self.nodes.filter(F.col("level") == level).drop("level")


def _build_parent_nodes(children: DataFrame, place: str, level: int) -> DataFrame:
    """Hash each parent's children in ``place`` order. Including the level stops a leaf matching an internal node."""
    sorted_children = F.sort_array(F.collect_list(F.struct(place, "sha256")))
    entries = F.transform(
        sorted_children, lambda child: F.concat_ws(":", child[place], child["sha256"])
    )
    return children.groupBy(
        "archive", integer_divide(place, LEVEL_SPANS[level]).alias("node")
    ).agg(
        F.sha2(F.concat_ws(" ", F.lit(level), entries), 256).alias("sha256"),
        F.lit(level).alias("level"),
    )


def index_replica(
    spark: SparkSession, folder: str, path: str, range_bytes: int = RANGE_BYTES
) -> FixityIndex:
    """Hash the WARC files in a folder and write their Merkle trees to a new path. Empty files count as missing.

    Each task reads ``range_bytes`` of a file. Unreadable data is split at range boundaries, so use the same
    value for all replicas.
    """
    with scratch_space(spark) as scratch:
        segments = write_table(
            read_segments(spark, folder, scratch, range_bytes), f"{path}/segments"
        )
    levels = [_build_parent_nodes(segments, "offset", 0)]
    for level in range(1, ROOT_LEVEL + 1):
        levels.append(_build_parent_nodes(levels[-1], "node", level))
    return FixityIndex(
        segments,
        write_table(
            reduce(DataFrame.union, levels), f"{path}/nodes", partition_by=["level"]
        ),
    )


def _filter_by_parents(
    rows: DataFrame, place: str, span: int, parent_nodes: DataFrame
) -> DataFrame:
    parents = parent_nodes.toDF("archive", "parent")
    return (
        rows.withColumn("parent", integer_divide(place, span))
        .join(parents, parents.columns, "semi")
        .drop("parent")
    )


def _join_expected_and_found(
    expected: DataFrame, found: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join the inputs as ``expected`` and ``found`` structs, either of which may be null."""
    left = expected.select(*join_keys, F.struct("*").alias("expected"))
    return left.join(
        found.select(*join_keys, F.struct("*").alias("found")), list(join_keys), "full"
    )


def _checksums_match() -> Column:
    return F.col("expected.sha256").eqNullSafe(F.col("found.sha256"))


def _compare_segments(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Match segments by checksum, then match the remainder by offset, and return the differences."""
    occurrence = F.row_number().over(
        Window.partitionBy("archive", "sha256").orderBy("offset")
    )
    numbered = (df.withColumn("repeat", occurrence) for df in (expected, found))
    by_checksum = _join_expected_and_found(*numbered, ["archive", "sha256", "repeat"])
    moved = by_checksum.filter("expected.offset != found.offset")
    by_offset = _join_expected_and_found(
        by_checksum.filter("found IS NULL").select("expected.*"),
        by_checksum.filter("expected IS NULL").select("found.*"),
        ["archive", "offset"],
    )
    return by_offset.select("archive", "expected", "found").union(
        moved.select("archive", "expected", "found")
    )


def audit_replica(trusted: FixityIndex, replica: FixityIndex) -> DataFrame:
    """Find all differences between a replica and a trusted copy, or the index built when the replica was written.

    A file with matching roots yields one row, with ``finding`` set to ``intact`` and the root hash in both hash
    columns. Other files yield one row per segment that is ``altered`` in place, ``missing``, ``unexpected``, or
    unchanged but ``moved`` by an insertion or deletion before it. Duplicate records are matched in file order.
    """
    indexes = trusted, replica
    with scratch_space(trusted.nodes.sparkSession) as scratch:
        node_pairs = roots = _join_expected_and_found(
            trusted.level(ROOT_LEVEL), replica.level(ROOT_LEVEL), ["archive", "node"]
        )
        for level in reversed(range(ROOT_LEVEL + 1)):
            mismatched_nodes = node_pairs.filter(~_checksums_match()).select(
                "archive", "node"
            )
            parents = broadcast_if_small(scratch.store(mismatched_nodes, "suspects"))
            if level:
                children = (
                    _filter_by_parents(
                        index.level(level - 1), "node", LEVEL_SPANS[level], parents
                    )
                    for index in indexes
                )
                node_pairs = _join_expected_and_found(*children, ["archive", "node"])

        segments = (
            _filter_by_parents(index.segments, "offset", LEVEL_SPANS[0], parents)
            for index in indexes
        )
        finding = (
            F.when(F.isnull("found"), "missing")
            .when(F.isnull("expected"), "unexpected")
            .when(_checksums_match(), "moved")
            .otherwise("altered")
        )
        hash_cols = F.col("expected.sha256").alias("expected_sha256"), F.col(
            "found.sha256"
        ).alias("found_sha256")
        differences = _compare_segments(*segments).select(
            "archive",
            finding.alias("finding"),
            *(
                F.coalesce(f"expected.{name}", f"found.{name}").alias(name)
                for name in ("record_id", "target_uri")
            ),
            *(
                F.col(f"expected.{name}").alias(f"expected_{name}")
                for name in ("offset", "length")
            ),
            *(
                F.col(f"found.{name}").alias(f"found_{name}")
                for name in ("offset", "length", "readable")
            ),
            *hash_cols,
        )
        intact = roots.filter(_checksums_match()).select(
            "archive", F.lit("intact").alias("finding"), *hash_cols
        )
        return materialize(
            differences.unionByName(intact, allowMissingColumns=True), "fixity-findings"
        )
