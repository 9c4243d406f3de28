"""Fit a hierarchical Pitman-Yor bigram model with distributed Gibbs sampling, on a corpus of any size.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are
the words that follow it. Each table adds one customer to a shared root restaurant, whose base distribution
is uniform over the vocabulary plus one unknown word (Teh, "A Hierarchical Bayesian Language Model based
on Pitman-Yor Processes", 2006).

Words are hash-partitioned into buckets called stripes. Each bigram is assigned to a cell of a square grid
by the stripes of its two words, so even the most frequent context is spread over a full row of tasks. In
each Gibbs sweep, the cells resample their table counts and send them to the stripes. The stripes resample
the root and return updated new-table weights in the ``pull`` column (see :mod:`quayside.llm.seating`).
Only two totals per sweep are collected to the driver.

Hashes do not compress, so the sweeps shuffle small integer indices instead. During counting, each key is
assigned a local index (``place``) in every cell that contains it and a vocabulary index (``entry``) in
its stripe.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.packets import (
    Columns,
    apply_by_address,
    select_packets,
    pack_columns,
    packet_schema,
    serialize_packets,
)
from quayside.llm.ragged import unique_with_inverse, sorted_distinct
from quayside.llm.seating import sample_restaurant_weights, sample_table_counts
from quayside.llm.text import chain_hashes, split_words, iter_text_blocks
from quayside.session import overridden
from quayside.sources import files
from quayside.sources.tables import write_table
from quayside.workspace import Scratch, materialize, scratch_space

CELL_BYTES = 12 << 20

# Each word has two keys: its even hash as a context, and that hash plus this offset as a predicted word (dish).
_DISH = 1
# Hash of the boundary token, which ends each text and is the context of its first word.
_BOUNDARY = 0

_BIGRAM_SCHEMA = packet_schema("context", "dish", "count")
_COUNTS_SCHEMA = packet_schema(
    "lone_pair",
    "context",
    "dish",
    "count",
    "own_key",
    "key",
    "cell",
    "place",
    "key_count",
    "key_lone",
)
_INDEXED_SCHEMA = packet_schema(
    "key", "entry", "lone", "cell", "stripe", "place", count="int64"
)
_TABLE_COUNTS_SCHEMA = packet_schema("entry", "cell", "place", "tables")
_SWEEP_OUTPUT_SCHEMA = packet_schema(
    "place", "pull", "entry", "mass", n_tables="int64", n_root_tables="int64"
)


class SamplingConfig(NamedTuple):
    """Hyperparameters for the context and root levels, and the numbers of burn-in and sampling sweeps.

    Discounts must be strictly between 0 and 1, and strengths must be positive.
    """

    discount: float = 0.8
    strength: float = 1.0
    root_discount: float = 0.6
    root_strength: float = 1.0
    burn_in: int = 4
    n_samples: int = 3
    seed: int = 42


class BigramModel(NamedTuple):
    """Averaged predictive probabilities in back-off form, materialized as two tables of ``key``, ``count`` and ``weight``.

    The log10 probability of a text is the sum of ``unknown_weight`` per token, the weights of its tokens
    found in ``words``, and the weights of its bigrams found in ``pairs``.
    """

    words: DataFrame
    pairs: DataFrame
    unknown_weight: float
    n_tokens: int
    n_words: int

    def save(self, path: str) -> None:
        """Save the model to ``path``. The totals are written last, so a partially saved model fails to load."""
        totals = self._asdict()
        for name in ("words", "pairs"):
            write_table(totals.pop(name), f"{path}/{name}")
        files.write_text(
            self.words.sparkSession, f"{path}/totals.json", json.dumps(totals)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BigramModel":
        totals = json.loads(files.read_text(spark, f"{path}/totals.json"))
        return cls(
            spark.read.parquet(f"{path}/words"),
            spark.read.parquet(f"{path}/pairs"),
            **totals,
        )


def build_token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the even hashes of the distinct tokens, each token's index into them, and the token count per text."""
    words = split_words(texts, fold_case=True)
    hashes = np.append(words.hashes() & ~_DISH, _BOUNDARY)
    return (
        hashes,
        np.insert(words.ids, words.bounds[1:], len(hashes) - 1),
        np.diff(words.bounds) + 1,
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _sort_rows(columns: Columns, by: str) -> Columns:
    order = np.argsort(columns[by])
    return {name: values[order] for name, values in columns.items()}


class _SweepState(NamedTuple):
    """State at the start of a sweep: total context and root table counts, and the uniform base probability."""

    number: int
    n_tables: int
    n_root_tables: int
    uniform: float

    def uniform_mass(self, sampling: SamplingConfig) -> float:
        return (
            sampling.root_strength + sampling.root_discount * self.n_root_tables
        ) * self.uniform

    def root_probability(
        self, mass: np.ndarray | float, sampling: SamplingConfig
    ) -> np.ndarray | float:
        return (mass + self.uniform_mass(sampling)) / (
            sampling.root_strength + self.n_tables
        )


def _unknown_word_log_prob(
    end_states: list[_SweepState], sampling: SamplingConfig
) -> float:
    return math.log10(
        np.mean([state.root_probability(0.0, sampling) for state in end_states])
    )


class _PartitionedSampler(NamedTuple):
    """Per-cell and per-stripe sampler steps. RNGs are keyed by seed, sweep and address, so tasks are safe to retry."""

    side: int
    sampling: SamplingConfig

    def stripe(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 1) % self.side

    def count_in_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, CELL_BYTES):
            hashes, tokens, _ = build_token_stream(block["text"])
            bigrams, counts = np.unique(
                np.roll(tokens, 1) << 32 | tokens, return_counts=True
            )
            contexts = hashes[bigrams >> 32]
            dishes = hashes[bigrams & 0xFFFFFFFF] + _DISH
            cells = self.stripe(contexts) * self.side + self.stripe(dishes)
            yield from serialize_packets(
                pack_columns(cells, context=contexts, dish=dishes, count=counts),
                _BIGRAM_SCHEMA,
            ).to_batches()

    def count_in_cell(self, cell: int, partial_counts: Columns) -> list[pa.Table]:
        """Aggregate a cell's bigram counts, encoding each bigram as two indices into the cell's keys.

        A singleton bigram has one customer, so its table count is always 1. Keys of repeated bigrams
        get the lowest indices, ordered by stripe and then by key.
        """
        keys, indices = unique_with_inverse(
            np.concatenate([partial_counts.pop("context"), partial_counts.pop("dish")])
        )
        contexts, dishes = indices.reshape(2, -1)
        bigrams, indices = np.unique(contexts << 32 | dishes, return_inverse=True)
        counts = _sum_by_index(indices, partial_counts["count"])
        key_indices = np.stack([bigrams >> 32, bigrams & 0xFFFFFFFF])
        is_singleton = counts == 1
        key_counts, singleton_counts = (
            _sum_by_index(key_indices.ravel(), np.tile(values, 2))
            for values in (counts, is_singleton)
        )

        order = np.lexsort([self.stripe(keys), key_counts == singleton_counts])
        keys = keys[order]
        key_counts = key_counts[order]
        singleton_counts = singleton_counts[order]
        cells = np.full(len(keys), cell)
        indices = np.arange(len(keys))
        contexts, dishes = np.argsort(order)[key_indices]
        return [
            pack_columns(
                cell,
                lone_pair=np.sort(contexts[is_singleton] << 32 | dishes[is_singleton]),
            ),
            pack_columns(
                cell,
                context=contexts[~is_singleton],
                dish=dishes[~is_singleton],
                count=counts[~is_singleton],
            ),
            pack_columns(cell, own_key=keys, place=indices),
            pack_columns(
                self.stripe(keys),
                key=keys,
                cell=cells,
                place=indices,
                key_count=key_counts,
                key_lone=singleton_counts,
            ),
        ]

    def count_in_stripe(self, stripe: int, key_stats: Columns) -> list[pa.Table]:
        """Build a stripe's vocabulary-to-cell index mapping, routing table for repeated bigrams, and vocabulary."""
        keys = sorted_distinct(key_stats["key"])
        vocab_indices = np.searchsorted(keys, key_stats.pop("key"))
        is_repeated = key_stats["key_count"] > key_stats["key_lone"]
        counts = _sum_by_index(vocab_indices, key_stats.pop("key_count"))
        singleton_counts = _sum_by_index(vocab_indices, key_stats.pop("key_lone"))
        cells = key_stats["cell"]
        local_indices = key_stats["place"]
        stripes = np.full(is_repeated.sum(), stripe)
        return [
            pack_columns(stripe, cell=cells, place=local_indices, entry=vocab_indices),
            pack_columns(
                cells[is_repeated],
                stripe=stripes,
                place=local_indices[is_repeated],
                entry=vocab_indices[is_repeated],
            ),
            pack_columns(
                stripe,
                key=keys,
                entry=np.arange(len(keys)),
                count=counts,
                lone=singleton_counts,
            ),
        ]

    def seat(
        self, state: _SweepState, cell: int, bigrams: Columns, key_weights: Columns
    ) -> np.ndarray:
        """Sample the table count of each repeated bigram in a cell. Sweep 0 uses a deterministic initial value."""
        contexts = bigrams["context"]
        dishes = bigrams["dish"]
        discount = self.sampling.discount
        table_counts = np.rint(bigrams["count"] ** discount).astype(np.int64)
        if state.number:
            order = np.argsort(contexts << 32 | dishes)
            weights_by_index = _sort_rows(key_weights, "place")["pull"]
            new_table_weights = (
                weights_by_index[contexts[order]].astype(np.float64)
                * weights_by_index[dishes[order]]
            )
            new_table_weights /= self.sampling.root_strength + state.n_tables
            rng = np.random.default_rng([self.sampling.seed, state.number, 0, cell])
            table_counts[order] = sample_table_counts(
                bigrams["count"][order], new_table_weights, discount, rng
            )
        return table_counts

    def report(
        self,
        state: _SweepState,
        cell: int,
        bigrams: Columns,
        routes: Columns,
        key_weights: Columns | None = None,
    ) -> list[pa.Table]:
        table_counts = self.seat(state, cell, bigrams, key_weights)
        tables_per_key = _sum_by_index(
            np.concatenate([bigrams["context"], bigrams["dish"]]),
            np.tile(table_counts, 2),
        )
        cells = np.full(len(tables_per_key), cell)
        local_indices = routes["place"]
        return [
            pack_columns(
                routes["stripe"],
                entry=routes["entry"],
                cell=cells,
                place=local_indices,
                tables=tables_per_key[local_indices],
            )
        ]

    def seat_root(
        self,
        state: _SweepState,
        stripe: int,
        vocabulary: Columns,
        table_counts: Columns,
    ) -> list[pa.Table]:
        """Resample the root and return new weights for the cells, table totals and, after burn-in, predictive masses.

        A context's mass is its unnormalized back-off weight. A dish's mass is its discounted count in the root.
        """
        sampling = self.sampling
        singleton_counts = _sort_rows(vocabulary, "entry")["lone"]
        rng = np.random.default_rng([sampling.seed, state.number, 1, stripe])
        context_tables, root_customers = (
            (
                singleton_counts
                + _sum_by_index(
                    table_counts["entry"], table_counts["tables"], len(singleton_counts)
                )
            )
            .reshape(-1, 2)
            .T
        )

        root_rng = np.random.default_rng([sampling.seed, state.number, 2])
        root_weight = sample_restaurant_weights(
            state.n_root_tables,
            sampling.root_discount,
            sampling.root_strength,
            root_rng,
        )
        new_table_weights = np.full(len(root_customers), root_weight * state.uniform)
        root_tables = sample_table_counts(
            root_customers, new_table_weights, sampling.root_discount, rng
        )
        dish_mass = root_customers - sampling.root_discount * root_tables

        # Sample the root distribution from a Dirichlet centered on its predictive probabilities.
        dish_weights = rng.standard_gamma(dish_mass + state.uniform_mass(sampling))
        context_weights = sample_restaurant_weights(
            context_tables, sampling.discount, sampling.strength, rng
        )
        key_weights = (
            np.column_stack([context_weights, dish_weights]).ravel().astype(np.float32)
        )
        masses = (
            np.column_stack(
                [sampling.strength + sampling.discount * context_tables, dish_mass]
            )
            .ravel()
            .astype(np.float32)
        )
        output_slice = slice(None if state.number >= sampling.burn_in else 0)
        return [
            pack_columns(
                table_counts["cell"],
                place=table_counts["place"],
                pull=key_weights[table_counts["entry"]],
            ),
            pack_columns(
                stripe,
                entry=np.arange(len(masses))[output_slice],
                mass=masses[output_slice],
            ),
            pack_columns(
                stripe,
                n_tables=root_customers.sum(keepdims=True),
                n_root_tables=root_tables.sum(keepdims=True),
            ),
        ]

    def factors(
        self, end_states: list[_SweepState], samples: tuple[Columns, ...]
    ) -> np.ndarray:
        """Return, per sample, the mass of each context and the root predictive probability of each dish in a stripe."""
        factors = np.stack(
            [_sort_rows(sample, "entry")["mass"] for sample in samples],
            dtype=np.float64,
        )
        for row, state in zip(factors, end_states):
            row[_DISH::2] = state.root_probability(row[_DISH::2], self.sampling)
        return factors

    def word_weights(
        self,
        end_states: list[_SweepState],
        stripe: int,
        vocabulary: Columns,
        *samples: Columns,
    ) -> list[pa.Table]:
        """Compute each word's log10 weight. Every token is a target once and a context once, so one weight covers both."""
        vocabulary = _sort_rows(vocabulary, "key")
        keys = vocabulary["key"][::2]
        counts = vocabulary["count"][::2]
        masses, probabilities = (
            self.factors(end_states, samples).mean(axis=0).reshape(-1, 2).T
        )
        back_off = masses / (self.sampling.strength + counts)
        weights = np.log10(back_off * probabilities) - _unknown_word_log_prob(
            end_states, self.sampling
        )
        return [pack_columns(stripe, key=keys, count=counts, weight=weights)]

    def send_factors(
        self,
        end_states: list[_SweepState],
        stripe: int,
        key_locations: Columns,
        *samples: Columns,
    ) -> list[pa.Table]:
        factors = self.factors(end_states, samples).astype(np.float32)
        columns = {
            f"factor_{i}": row[key_locations["entry"]] for i, row in enumerate(factors)
        }
        return [
            pack_columns(key_locations["cell"], place=key_locations["place"], **columns)
        ]

    def pair_weights(
        self,
        start_states: list[_SweepState],
        cell: int,
        cell_keys: Columns,
        singletons: Columns,
        bigrams: Columns,
        factor_columns: Columns,
        *sweep_weights: Columns,
    ) -> list[pa.Table]:
        """Compute the log10 ratio of each bigram's mean predictive probability to its back-off probability."""
        keys = _sort_rows(cell_keys, "place")["own_key"]
        _, *factors = _sort_rows(factor_columns, "place").values()
        # Reusing the same seeds and weights reproduces the table counts that were sent to the stripes.
        table_counts = np.mean(
            [
                self.seat(state, cell, bigrams, key_weights)
                for state, key_weights in zip(start_states, sweep_weights)
            ],
            axis=0,
        )
        contexts = np.concatenate([singletons["lone_pair"] >> 32, bigrams["context"]])
        dishes = np.concatenate([singletons["lone_pair"] & 0xFFFFFFFF, bigrams["dish"]])
        counts, table_counts = (
            np.concatenate([np.ones_like(singletons["lone_pair"]), values])
            for values in (bigrams["count"], table_counts)
        )

        back_off_mass = sum(
            row[contexts].astype(np.float64) * row[dishes] for row in factors
        ) / len(factors)
        means = np.mean(factors, axis=0, dtype=np.float64)
        weights = np.log10(
            (counts - self.sampling.discount * table_counts + back_off_mass)
            / (means[contexts] * means[dishes])
        )
        bigram_keys = chain_hashes(keys[contexts], keys[dishes] - _DISH)
        order = np.argsort(bigram_keys)
        return [
            pack_columns(
                cell,
                key=bigram_keys[order],
                count=counts[order],
                weight=weights[order].astype(np.float32),
            )
        ]


def _materialize_entries(packets: DataFrame, label: str) -> DataFrame:
    entries = packets.select(
        F.posexplode("key").alias("place", "key"), "count", "weight"
    )
    # Keys are sorted within each cell or stripe, so they benefit from Parquet v2 delta encoding.
    with overridden(packets.sparkSession, {"parquet.writer.version": "v2"}):
        return materialize(
            entries.selectExpr(
                "key", "count[place] AS count", "weight[place] AS weight"
            ),
            label,
        )


def _run_sweeps(
    sampler: _PartitionedSampler,
    repeated_bigrams: DataFrame,
    indexed: DataFrame,
    n_words: int,
    scratch: Scratch,
) -> tuple[list[_SweepState], list[DataFrame]]:
    """Run the Gibbs sweeps and return the states and materialized outputs from the last burn-in sweep onward."""
    states = [_SweepState(0, 0, n_words, 1 / (n_words + 1))]
    outputs = []
    routes = select_packets(indexed, "stripe", "place", "entry")
    vocabulary = select_packets(indexed, "lone", "entry")
    for sweep in range(sampler.sampling.burn_in + sampler.sampling.n_samples):
        key_weights = [
            select_packets(output, "place", "pull") for output in outputs[-1:]
        ]
        table_counts = apply_by_address(
            partial(sampler.report, states[-1]),
            _TABLE_COUNTS_SCHEMA,
            repeated_bigrams,
            routes,
            *key_weights,
        )
        sweep_output = apply_by_address(
            partial(sampler.seat_root, states[-1]),
            _SWEEP_OUTPUT_SCHEMA,
            vocabulary,
            table_counts,
        )
        outputs.append(scratch.store(sweep_output, "sweep"))
        totals = (
            outputs[-1].selectExpr("sum(n_tables[0])", "sum(n_root_tables[0])").first()
        )
        states.append(
            _SweepState(sweep + 1, totals[0] or 0, totals[1] or 0, states[0].uniform)
        )
        if len(outputs) > sampler.sampling.n_samples + 1:
            scratch.release(outputs.pop(0))
    return states[-len(outputs) :], outputs


def fit_bigram_model(
    docs: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    cell_bytes: int = CELL_BYTES,
) -> BigramModel:
    """Fit a bigram model on the ``text`` column. Rows are not deduplicated, and no word or bigram is pruned.

    Texts are split on ASCII whitespace, with A to Z lowercased and a boundary token appended; a null or
    empty text yields only the boundary token. With no input rows, every token is unknown and has probability 1.

    An observed bigram gets its mean predictive probability over the post-burn-in sweeps. An unseen bigram
    backs off to the mean root probability, scaled by the context's mean back-off weight. The grid has roughly
    one cell per ``cell_bytes`` of text, so the model depends on the data and arguments, not on the cluster.
    """
    if min(sampling.burn_in, sampling.n_samples) < 1:
        raise ValueError("at least one sweep must be discarded and one kept")
    texts = docs.select("text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sampler = _PartitionedSampler(math.isqrt(n_bytes // cell_bytes) + 1, sampling)

    with scratch_space(docs.sparkSession) as scratch:
        partial_counts = texts.mapInArrow(
            sampler.count_in_blocks, from_arrow_schema(_BIGRAM_SCHEMA)
        )
        cell_counts = scratch.store(
            apply_by_address(sampler.count_in_cell, _COUNTS_SCHEMA, partial_counts),
            "word-pairs",
        )
        repeated_bigrams = select_packets(cell_counts, "context", "dish", "count")
        key_stats = select_packets(
            cell_counts, "key", "cell", "place", "key_count", "key_lone"
        )
        indexed = scratch.store(
            apply_by_address(sampler.count_in_stripe, _INDEXED_SCHEMA, key_stats),
            "vocabulary",
        )
        vocabulary = select_packets(indexed, "count", "key")
        key_totals = (
            vocabulary.selectExpr("explode(count) AS n")
            .selectExpr("coalesce(sum(n), 0)", "count(*)")
            .first()
        )
        n_tokens, n_words = (total // 2 for total in key_totals)

        states, outputs = _run_sweeps(
            sampler, repeated_bigrams, indexed, n_words, scratch
        )
        start_states, end_states = states[:-1], states[1:]
        sweep_weights = [
            select_packets(output, "place", "pull") for output in outputs[:-1]
        ]
        masses = [select_packets(output, "entry", "mass") for output in outputs[1:]]

        entry_schema = partial(packet_schema, key="int64", count="int64")
        words = apply_by_address(
            partial(sampler.word_weights, end_states),
            entry_schema(weight="double"),
            vocabulary,
            *masses,
        )
        words = _materialize_entries(words, "model-words")

        factor_schema = packet_schema(
            "place", *(f"factor_{i}" for i in range(len(masses)))
        )
        key_locations = select_packets(indexed, "cell", "place", "entry")
        factors = apply_by_address(
            partial(sampler.send_factors, end_states),
            factor_schema,
            key_locations,
            *masses,
        )
        factors = scratch.store(factors, "factors")
        scratch.release(indexed)

        cell_inputs = (
            select_packets(cell_counts, "own_key", "place"),
            select_packets(cell_counts, "lone_pair"),
            repeated_bigrams,
            factors,
            *sweep_weights,
        )
        bigrams = _materialize_entries(
            apply_by_address(
                partial(sampler.pair_weights, start_states),
                entry_schema(weight="float"),
                *cell_inputs,
            ),
            "model-pairs",
        )
    return BigramModel(
        words, bigrams, _unknown_word_log_prob(end_states, sampling), n_tokens, n_words
    )
