"""Group near-duplicate documents with bottom-k MinHash sketches.

1. Sketch each text as the ``k`` smallest hashes of its shingles. Identical shingle sets are linked
   immediately and deduplicated to a single representative.
2. Build an inverted index from sketch value to document. Matching sketches must share many values, so
   prefix filtering indexes each document under only its rarest shared values, which excludes boilerplate.
3. Merge posting lists with the same minimum document id into a candidate group, and split it into tiles
   of bounded size. Within a tile, estimate similarity from union sketches and verify it on the full sets.
4. Emit only the spanning edges of each tile. Their connected components are the duplicate groups.
5. If a large candidate group still spans several components, bound each member's similarity using the
   shingles shared across components. Only members that could still match are compared in further tiles.
"""

import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.bottom_k import (
    SimilarityConfig,
    build_shingle_sets,
    find_spanning_edges,
)
from quayside.llm.components import connected_components
from quayside.llm.ragged import to_list_array, sizes_to_offsets
from quayside.llm.text import iter_text_blocks
from quayside.operators.lookup import broadcast_if_small, join_aggregate
from quayside.workspace import Scratch, materialize, scratch_space

BLOCK_DOCUMENTS = 400

# When sizing blocks, a document counts as one extra document per this many shingles.
_SHINGLES_PER_DOCUMENT = 2000
# The kinds each member kind is compared with: 0 outer leader, 1 inner leader, 2 outer follower, 3 inner follower.
_PARTNER_KINDS = [[0, 1, 2, 3], [0, 2], [0, 1], [0]]
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>"


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = build_shingle_sets(block["text"], similarity.shingle_words)
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            min_hashes = np.concatenate(
                [hashes[: similarity.sketch_size] for hashes in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ],
                    "sketch": to_list_array(
                        min_hashes,
                        sizes_to_offsets(sizes.clip(max=similarity.sketch_size)),
                    ),
                }
            )

    return docs.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _aggregate_document_sizes(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )


def _min_sketch_overlap(similarity: SimilarityConfig) -> Column:
    """Return the minimum number of values a sketch should share with any match. Guaranteed for small sets."""
    percent = similarity.percent
    k = similarity.sketch_size
    overlap_if_union_fits = F.expr(f"(n_shingles * {percent} + 99) div 100")
    max_unshared = F.expr(f"n_shingles * {100 - percent} div {percent}")
    return F.least(
        overlap_if_union_fits,
        F.greatest(k - max_unshared, F.lit(similarity.least_agreement())),
    ).cast("int")


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build ``doc_id`` and ``value`` postings in which any two sketches with enough overlap share a value.

    Uses prefix filtering: if two sketches share ``n`` values, the rarest is not among either's ``n - 1`` most frequent.
    """
    postings = sketches.select(
        "doc_id",
        _min_sketch_overlap(similarity).alias("overlap"),
        F.explode("sketch").alias("value"),
    )
    shared_counts = postings.groupBy("value").count().filter("count > 1")
    rarest_first = F.sort_array(F.collect_set(F.struct("count", "value")))["value"]
    prefix = F.slice(
        rarest_first,
        1,
        F.greatest(F.size(rarest_first) - F.min("overlap") + 1, F.lit(0)),
    )
    prefixes = (
        join_aggregate(postings, shared_counts, "value")
        .groupBy("doc_id")
        .agg(prefix.alias("values"))
    )
    return prefixes.select("doc_id", F.explode("values").alias("value"))


def _build_candidate_groups(postings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Merge posting lists by ``pivot``, their minimum id, and return the distinct members with their ``load``."""
    pivots = (
        postings.groupBy("value")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = (
        join_aggregate(postings, pivots, "value").select("pivot", "doc_id").distinct()
    )
    load = 1 + F.expr(f"n_shingles div {_SHINGLES_PER_DOCUMENT}")
    return members.join(sizes, "doc_id").withColumn("load", load)


def _hash_to_block(n_blocks: Column | str, salt: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), n_blocks)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to up to two tiles of its candidate group for all-pairs comparison.

    A small candidate group fits in one tile and is fully resolved there. In a large one, the tiles
    overlap enough to connect any large cluster of near duplicates in linear time.
    """
    tile = F.explode(
        F.array_distinct(
            F.array(_hash_to_block("n_blocks", 1), _hash_to_block("n_blocks", 2))
        )
    )
    tiles = members.select("pivot", tile.alias("row"), "doc_id")
    return tiles.selectExpr(
        "pivot",
        "row",
        "row AS column",
        "doc_id",
        "doc_id AS component_id",
        "doc_id AS side",
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component."""
    is_split = F.min("component_id") != F.max("component_id")
    return (
        rows.groupBy(key).agg(is_split.alias("is_split")).filter("is_split").select(key)
    )


def _find_large_components(members: DataFrame, block_documents: int) -> DataFrame:
    """Return each candidate group's largest component, flagged ``is_largest``, and any others over the block size."""
    loads = members.groupBy("pivot", "component_id").agg(F.sum("load").alias("load"))
    largest = loads.groupBy("pivot").agg(
        F.max(F.struct("load", "component_id"))["component_id"].alias("largest")
    )
    flagged = join_aggregate(loads, largest, "pivot").withColumn(
        "is_largest", F.expr("component_id = largest")
    )
    return flagged.filter(F.col("is_largest") | (F.col("load") > block_documents)).drop(
        "load", "largest"
    )


def _filter_by_shingle_overlap(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Keep the members that share enough shingles with other components for a match to be possible.

    The smaller set in a matching pair must meet a stricter bound, which ``can_lead`` flags. This prunes texts
    and whole near-duplicate clusters that share only a long template, without any pairwise comparison.
    """
    labels = broadcast_if_small(
        scratch.store(members.select("doc_id", "component_id").distinct(), "labels")
    )
    shingle_sets = _compute_sketches(
        docs.join(labels, "doc_id", "semi"),
        similarity._replace(sketch_size=sys.maxsize),
    )
    shingles = shingle_sets.join(labels, "doc_id").select(
        "doc_id", "component_id", F.explode("sketch").alias("value")
    )
    shared_shingles = scratch.store(
        _find_cross_component_keys(shingles, "value"), "common-shingles"
    )
    shared_counts = (
        shingles.join(broadcast_if_small(shared_shingles), "value")
        .groupBy("doc_id")
        .count()
    )

    percent = similarity.percent
    size = F.col("n_shingles")
    n_shared = F.expr("IF(n_rows = 1, zeroifnull(count), n_shingles)")
    eligible = members.join(shared_counts, "doc_id", "left").filter(
        100 * n_shared >= percent * size
    )
    return scratch.store(
        eligible.withColumn(
            "can_lead", (100 + percent) * n_shared >= 2 * percent * size
        ),
        "reaching",
    )


def _assign_remaining_tiles(
    members: DataFrame, is_inner: Column, block_documents: int
) -> DataFrame:
    """Assign tiles covering every pair in a candidate group, unless both are inner or neither has ``can_lead``."""
    kind = F.col("kind")
    partner_kind = F.col("other")
    bounds = F.col("bounds")
    members = members.withColumn(
        "kind", 2 * (~F.col("can_lead")).cast("int") + is_inner.cast("int")
    )
    loads = (
        F.sum(F.when(kind == kind_id, F.col("load")).otherwise(0))
        for kind_id in range(len(_PARTNER_KINDS))
    )
    block_offsets = accumulate(
        (F.ceil(load / block_documents) for load in loads), initial=F.lit(0)
    )
    group_bounds = members.groupBy("pivot").agg(F.array(*block_offsets).alias("bounds"))
    block_pairs = (
        join_aggregate(members, group_bounds, "pivot")
        .withColumn(
            "block", bounds[kind] + _hash_to_block(bounds[kind + 1] - bounds[kind], 0)
        )
        .withColumn("other", F.explode(F.lit(_PARTNER_KINDS)[kind]))
        .filter(bounds[partner_kind] < bounds[partner_kind + 1])
        .withColumn(
            "partner",
            F.explode(F.sequence(bounds[partner_kind], bounds[partner_kind + 1] - 1)),
        )
    )
    return block_pairs.selectExpr(
        "pivot",
        "least(block, partner) AS row",
        "greatest(block, partner) AS column",
        "doc_id",
        "component_id",
        "if(block = partner, doc_id, block) AS side",
    )


def _verified_links(
    docs: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    min_estimate = similarity.least_agreement() / similarity.sketch_size

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids, components, sides = (
            tile[name].to_numpy() for name in ("doc_id", "component_id", "side")
        )
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        edge_indices = np.array(
            list(
                find_spanning_edges(
                    shingle_sets, components, sides, similarity, min_estimate
                )
            ),
            np.int64,
        )
        return pa.table(list(ids[edge_indices.reshape(-1, 2).T]), ["one", "other"])

    tiled_docs = docs.join(broadcast_if_small(tiles), "doc_id").distinct()
    return tiled_docs.groupBy("pivot", "row", "column").applyInArrow(
        find_tile_edges, "one bigint, other bigint"
    )


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
    scratch: Scratch,
) -> DataFrame:
    sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    exact_duplicates = join_aggregate(
        sketches, canonical_ids.filter("n > 1"), "digest"
    ).filter("doc_id != original")
    exact_duplicates = scratch.store(
        exact_duplicates.select("doc_id", "digest", "original"), "copies"
    )
    unique_sketches = sketches.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "digest"], "anti"
    )

    members = _build_candidate_groups(
        scratch.store(
            _build_inverted_index(unique_sketches, similarity), "inverted-lists"
        ),
        _aggregate_document_sizes(sketches),
    )
    members = scratch.store(members, "neighbourhoods")
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum("load") / block_documents).alias("n_blocks")
    )
    members = join_aggregate(members, block_counts, "pivot")

    def merge_components(known_edges: DataFrame, tiles: DataFrame) -> DataFrame:
        return connected_components(
            known_edges.union(_verified_links(docs, tiles, similarity)), scratch
        )

    components = merge_components(
        exact_duplicates.select("doc_id", "original"),
        scratch.store(_assign_initial_tiles(members), "tiles"),
    )
    large_groups = scratch.store(
        _with_component(members.filter("n_blocks > 1"), components),
        "large-neighbourhoods",
    )
    if large_groups.isEmpty():
        return components
    large_components = scratch.store(
        _find_large_components(large_groups, block_documents), "large-components"
    )
    large_groups = large_groups.join(
        broadcast_if_small(large_components), ["pivot", "component_id"], "left"
    )
    in_large_component = F.col("is_largest").isNotNull()

    # Compare small components with all others first, then large ones only with each other. Excluding the
    # outliers around a large component stops them from making all of its shingles look shared.
    for candidates, is_inner in (
        (large_groups, in_large_component),
        (large_groups.filter(in_large_component), F.col("is_largest")),
    ):
        candidates = scratch.store(
            join_aggregate(
                candidates, _find_cross_component_keys(candidates, "pivot"), "pivot"
            ),
            "rivals",
        )
        if candidates.isEmpty():
            break
        eligible = _filter_by_shingle_overlap(docs, candidates, similarity, scratch)
        tiles = scratch.store(
            _assign_remaining_tiles(eligible, is_inner, block_documents), "tiles"
        )
        if not tiles.isEmpty():
            components = merge_components(components, tiles)
    return components


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``n_shingles``, ``n_rows`` and ``component_id`` (the minimum id in its group) for each ``doc_id``.

    Texts without words never match. Rows that share an id count as one document, which matches on any
    of their texts and takes the size of the largest. Rows with a null id never match and are aggregated
    under null. Each task holds at most about twice ``block_documents`` documents, fewer if they are
    long; this setting does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    with scratch_space(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(docs, similarity), "sketches")
        components = _find_duplicate_components(
            docs, sketches, similarity, block_documents, scratch
        )
        return materialize(
            _with_component(_aggregate_document_sizes(sketches), components),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, plus all rows with a null id.

    If several rows share that id, keep the one with the longest text. Texts are shuffled only if the
    ids to drop are too many to broadcast.
    """
    groups = group_near_duplicates(docs, similarity)
    excluded_ids = groups.filter("doc_id != component_id OR n_rows > 1").select(
        "doc_id"
    )
    unique_docs = docs.join(
        broadcast_if_small(excluded_ids),
        docs["doc_id"] == excluded_ids["doc_id"],
        "anti",
    )
    repeated_ids = groups.filter("doc_id = component_id AND n_rows > 1").select(
        "doc_id"
    )
    if repeated_ids.isEmpty():
        return unique_docs
    rank = F.struct(F.length("text"), F.xxhash64(F.to_json(F.struct("*"))))
    rows = docs.select("doc_id", F.struct("*").alias("row"), rank.alias("rank"))
    rows_by_id = rows.join(broadcast_if_small(repeated_ids), "doc_id").groupBy("doc_id")
    return unique_docs.union(
        rows_by_id.agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )
