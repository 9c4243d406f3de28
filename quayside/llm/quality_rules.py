"""Filter out documents whose character or common-word distribution deviates from that of their language.

Each document has two histograms: one over character classes, and one over the language's most common
words plus a bin for all others. Both are compared with the language's reference distributions by
Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). Everything runs as native Spark
expressions, and texts are shuffled only if the language references are too large to broadcast.
"""

import math
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.lookup import get_broadcast_limit
from quayside.workspace import materialize

N_COMMON_WORDS = 20

# Regex character classes, without the brackets. Each character is assigned to the first class that matches.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "space": r"\x20\x09-\x0D",
    "upper": r"\p{Lu}",
    "other_letter": r"\p{L}\p{M}",
    "digit": r"\p{N}",
    "symbol": r"#*$%&|<>",
    "exclamation": r"!?",
    "punctuation": r"\p{P}",
    "other": r"\s\S",
}

_SPACE = CHARACTER_CLASSES["space"]
_WINDOW_WORDS = 3
_LOW_32_BITS = 0xFFFFFFFF


class QualityRules(NamedTuple):
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated n-grams.
    A histogram is checked only if the document reaches ``min_characters`` or ``min_histogram_words`` respectively,
    and its language reaches ``min_reference_words``. Short texts have more sampling noise, so each squared
    distance threshold is raised by ``noise_factor`` times the expected divergence for a sample of that length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.27
    max_word_distance: float = 0.30
    min_characters: int = 200
    min_histogram_words: int = 50
    min_reference_words: int = 2000
    noise_factor: float = 1.5


def _split_words(text: Column) -> Column:
    """Split text into words. Whitespace is normalized to spaces first, as a single-character split needs no regex."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Select null-filled ``lang`` and ``text``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "text"))
    return docs.select(F.struct("*").alias("row"), *filled)


def _with_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``class_counts``. Classes are stripped one at a time, so only the first regex scans most of the text.

    Spaces are removed beforehand, so that regex matches a few long runs of letters instead of every word.
    """
    stripped_cols = [
        "without_blanks",
        *(f"without_{name}" for name in CHARACTER_CLASSES),
    ]
    texts = texts.withColumn("without_blanks", F.replace("text", F.lit(" ")))
    counts = {}
    for (input_col, output_col), (name, char_class) in zip(
        pairwise(stripped_cols), CHARACTER_CLASSES.items()
    ):
        texts = texts.withColumn(
            output_col, F.regexp_replace(input_col, f"[{char_class}]+", "")
        )
        counts[name] = F.length(input_col) - F.length(output_col)
    counts["space"] += F.octet_length("text") - F.octet_length("without_blanks")
    return texts.withColumn("class_counts", F.array(*counts.values())).drop(
        *stripped_cols
    )


def build_language_references(
    docs: DataFrame, n_common_words: int = N_COMMON_WORDS
) -> DataFrame:
    """Materialize one row of reference statistics per ``lang``, over all its documents. A null ``lang`` is treated as empty.

    Each row has ``class_shares``, ``common_words`` (lowercased, with ties broken by code point order), their
    ``word_shares`` followed by the share of all other words, and the total word count, ``reference_words``.
    """
    texts = _prepare_texts(docs).drop("row")
    class_totals = [
        F.sum(F.col("class_counts")[i]) for i in range(len(CHARACTER_CLASSES))
    ]
    class_shares = F.array(
        *(F.try_divide(total, F.sum(F.length("text"))) for total in class_totals)
    )
    class_stats = (
        _with_class_counts(texts)
        .groupBy("lang")
        .agg(class_shares.alias("class_shares"))
    )

    vocabulary = (
        texts.select("lang", F.explode(_split_words(F.lower("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    totals = vocabulary.groupBy("lang").agg(F.sum("count").alias("reference_words"))
    # Spark also applies the rank limit before the shuffle, so no task sorts an entire vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        vocabulary.withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    n_other = F.col("reference_words") - _array_sum("common.count")
    counts = F.array_append(F.col("common.count").cast("array<double>"), n_other)
    references = top_words.join(totals, "lang").join(class_stats, "lang")
    return materialize(
        references.select(
            "lang",
            "class_shares",
            F.col("common.word").alias("common_words"),
            F.transform(counts, lambda count: count / F.col("reference_words")).alias(
                "word_shares"
            ),
            "reference_words",
        ),
        "language-references",
    )


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the base-2 distance between ``counts / total`` and a reference distribution, or null if either is undefined."""

    def divergence_term(count: Column, q: Column) -> Column:
        p = count / total
        kl_terms = (
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )
        return sum(kl_terms) / 2

    divergence = _array_sum(F.zip_with(counts, reference_probs, divergence_term))
    return F.when(
        (total > 0) & reference_probs.isNotNull(),
        F.sqrt(F.greatest(divergence, F.lit(0.0))),
    )


def _with_repeat_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Integers sort quickly, so a first pass finds candidates using the
    word ``hashes``, with the position packed into the low bits. A second pass compares the candidates' exact text.
    """

    def get_ngram(col_name: str, start: Column) -> list[Column]:
        return [
            F.get(col_name, start + offset if offset else start)
            for offset in range(_WINDOW_WORDS)
        ]

    def pack_hash_and_position(start: Column) -> Column:
        shifted = (
            F.shiftleft(word_hash, 32 + offset)
            for offset, word_hash in enumerate(get_ngram("hashes", start))
        )
        return reduce(lambda acc, word_hash: acc.bitwiseXOR(word_hash), shifted, start)

    def find_adjacent_duplicates(col_name: str, key) -> Column:
        return F.filter(
            col_name,
            lambda x, i: key(x).isin(
                key(F.get(col_name, i - 1)), key(F.get(col_name, i + 1))
            ),
        )

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram("words", start)).alias("window"),
            start.alias("start"),
        )

    last_start = F.size("words") - _WINDOW_WORDS
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    candidates = find_adjacent_duplicates(
        "hashed", lambda packed: F.shiftright(packed, 32)
    )
    repeat_starts = find_adjacent_duplicates(
        "suspects", lambda candidate: candidate["window"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(
            repeat_starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
    )
    return (
        texts.withColumn(
            "hashed", F.sort_array(F.transform(starts, pack_hash_and_position))
        )
        .withColumn("suspects", F.sort_array(F.transform(candidates, resolve_ngram)))
        .withColumn("n_repeat_words", F.size(F.array_distinct(covered_positions)))
    )


def _with_word_counts(texts: DataFrame, max_common_words: int) -> DataFrame:
    """Add ``word_counts``: the count of each of the ``common_words`` in ``hashes``, then the count of all other words.

    The loop is unrolled into one expression per word because, unlike a lambda, that supports Spark codegen.
    """
    common_hashes = (
        F.xxhash64(F.get("common_words", i)) for i in range(max_common_words)
    )
    counts = F.array(
        *(
            F.size("hashes") - F.size(F.array_remove("hashes", word_hash))
            for word_hash in common_hashes
        )
    ).cast("array<int>")
    with_counts = texts.withColumn(
        "word_counts", F.slice(counts, 1, F.array_size("common_words"))
    )
    n_other = F.size("hashes") - _array_sum("word_counts").cast("int")
    return with_counts.withColumn("word_counts", F.array_append("word_counts", n_other))


def _with_verdict(
    docs: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return each input ``row`` with a ``verdict`` struct of quality metrics and pass/fail flags."""
    total_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    reference_bytes, max_common_words = (
        n or 0
        for n in references.agg(total_bytes, F.max(F.size("common_words"))).first()
    )
    if reference_bytes <= get_broadcast_limit(docs):
        references = F.broadcast(references)
    texts = _with_class_counts(_prepare_texts(docs).join(references, "lang", "left"))
    texts = texts.withColumn("words", _split_words(F.col("text")))
    texts = texts.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    texts = _with_word_counts(_with_repeat_words(texts), max_common_words)
    texts = texts.withColumns(
        {
            "n_characters": F.length("text"),
            "n_words": F.size("words").cast("bigint"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
        }
    )
    n_characters = F.col("n_characters")
    n_words = F.col("n_words")
    texts = texts.withColumns(
        {
            "character_distance": jensen_shannon_distance(
                F.col("class_counts"), n_characters, F.col("class_shares")
            ),
            "word_distance": jensen_shannon_distance(
                F.col("word_counts"), n_words, F.col("word_shares")
            ),
        }
    )

    def exceeds_threshold(
        distance_col: str,
        threshold: float,
        counts_col: str,
        sample_size: Column,
        min_sample_size: int,
    ) -> Column:
        noise = F.try_divide(F.size(counts_col) - 1, 8 * math.log(2) * sample_size)
        return (sample_size >= min_sample_size) & (
            F.col(distance_col) > F.sqrt(threshold**2 + rules.noise_factor * noise)
        )

    def get_class_count(name: str) -> Column:
        return F.col("class_counts")[list(CHARACTER_CLASSES).index(name)]

    is_outlier = (F.col("reference_words") >= rules.min_reference_words) & (
        exceeds_threshold(
            "character_distance",
            rules.max_character_distance,
            "class_counts",
            n_characters,
            rules.min_characters,
        )
        | exceeds_threshold(
            "word_distance",
            rules.max_word_distance,
            "word_counts",
            n_words,
            rules.min_histogram_words,
        )
    )
    n_repeat_words = F.col("n_repeat_words").cast("bigint")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    counts = {
        "n_words": n_words,
        "word_chars": n_characters - get_class_count("space"),
        "n_symbols": get_class_count("symbol"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": n_repeat_words,
    }
    verdict = F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.coalesce(is_outlier, F.lit(False))).alias("kept"),
        "character_distance",
        "word_distance",
    )
    # The explode blocks predicate pushdown, which would inline the arrays into lambdas and recompute them per word.
    return texts.select("row", F.explode(F.array(verdict)).alias("verdict"))


def evaluate_document_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, counts, distances, ``base_failed`` and ``kept`` for every row of ``docs``, including duplicates.

    A text with no words fails the base rules. Distances are null when the histogram is empty or the
    language has no reference; in that case only the base rules apply.
    """
    return _with_verdict(
        docs.select("doc_id", "lang", "text"), references, rules
    ).select("row.doc_id", "verdict.*")


def filter_documents_by_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_document_quality` marks as ``kept``."""
    return _with_verdict(docs, references, rules).filter("verdict.kept").select("row.*")
