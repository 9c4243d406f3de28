"""Score documents with a bigram model and an add-one smoothed unigram baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.pitman_yor import BigramModel, build_token_stream
from quayside.llm.text import chain_hashes
from quayside.llm.weight_sums import MAX_BROADCAST_KEYS, KeyOccurrences, sum_weights
from quayside.workspace import materialize, scratch_space


def _extract_unigram_keys(texts: pa.Array) -> KeyOccurrences:
    hashes, tokens, n_tokens = build_token_stream(texts)
    keys, key_indices = np.unique(hashes, return_inverse=True)
    return KeyOccurrences(
        keys, key_indices[tokens], np.repeat(np.arange(len(texts)), n_tokens)
    )


def _extract_bigram_keys(texts: pa.Array) -> KeyOccurrences:
    hashes, tokens, n_tokens = build_token_stream(texts)
    token_hashes = hashes[tokens]
    keys = chain_hashes(np.roll(token_hashes, 1), token_hashes)
    order = np.argsort(keys)
    return KeyOccurrences(
        keys[order], slice(None), np.repeat(np.arange(len(texts)), n_tokens)[order]
    )


def score_documents(
    docs: DataFrame, model: BigramModel, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score every row of ``docs`` with the model, including duplicates and rows with a null id.

    ``n_tokens`` counts the words plus an end token, which null and empty texts also have; ``n_known`` counts
    the tokens seen in training. ``score`` is the log10 probability of the text, and ``perplexity`` the inverse
    probability per token. ``base_score`` is the log10 probability under an add-one smoothed unigram model.
    """
    unigram_weights = model.words.withColumns(
        {"known": F.lit(1.0), "add_one": F.log10(F.col("count") + 1)}
    )
    join_key = F.struct("doc_id", "text_hash").alias("row")
    with scratch_space(docs.sparkSession) as scratch:
        unigram_sums = scratch.store(
            sum_weights(
                docs, _extract_unigram_keys, unigram_weights, max_broadcast_keys
            ),
            "word-sums",
        )
        bigram_sums = scratch.store(
            sum_weights(docs, _extract_bigram_keys, model.pairs, max_broadcast_keys),
            "pair-sums",
        )
        unique_bigram_sums = bigram_sums.groupBy(join_key).agg(
            F.max("weight").alias("pair_weight")
        )
        sums = unigram_sums.withColumn("row", join_key).join(unique_bigram_sums, "row")

        n_tokens = F.col("n_keys")
        score = n_tokens * model.unknown_weight + F.col("weight") + F.col("pair_weight")
        scores = sums.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            F.col("known").cast("bigint").alias("n_known"),
            (
                F.col("add_one")
                - n_tokens * math.log10(model.n_tokens + model.n_words + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )
        return materialize(scores, "perplexities")
