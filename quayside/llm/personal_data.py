"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds all anchors: at-signs, URL schemes, digits and keywords. The
parsers in :mod:`quayside.llm.anchor_parsers` run only at those matches, so plain prose costs a single scan.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import anchor_parsers as parsers
from quayside.llm.text import map_text_blocks

Span = tuple[str, int, int]


class PiiRule(NamedTuple):
    kind: str
    anchors: Sequence[str]
    parse: parsers.Parser


def _expand_case_variants(*words: str) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.title(), word.upper())
        }
    )


# PII kinds and their anchors. Spans with the same start offset are returned in this order.
RULES = (
    PiiRule("email", ["@"], parsers.email),
    PiiRule("ip", string.digits, parsers.ipv4),
    PiiRule("card", string.digits, parsers.card),
    PiiRule("phone", ["+"], parsers.phone),
    PiiRule("ipv6", [":"], parsers.ipv6),
    PiiRule("login", ["://"], parsers.login),
    PiiRule("iban", string.digits, parsers.iban),
    PiiRule("ssn", _expand_case_variants("ssn", "social security"), parsers.ssn),
    PiiRule(
        "account",
        _expand_case_variants(
            "account", "acct", "passport", "konto", "compte", "cuenta"
        ),
        parsers.account,
    ),
    PiiRule(
        "local_phone",
        _expand_case_variants("tel", "telephone", "phone", "mobile", "fax", "sms"),
        parsers.local_phone,
    ),
    PiiRule(
        "secret",
        _expand_case_variants(
            "password", "passwd", "secret", "token", "api_key", "api key", "access_key"
        ),
        parsers.secret,
    ),
    PiiRule(
        "address",
        ["Street", "Avenue", "Road", "Lane", "Drive", "Boulevard", "Square"],
        parsers.street_address,
    ),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of the rules it triggers."""
    rules_by_anchor = defaultdict(list)
    for rule_index, rule in enumerate(RULES):
        for anchor in rule.anchors:
            rules_by_anchor[anchor].append(rule_index)
    automaton = ahocorasick.Automaton()
    for anchor, rule_indices in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rule_indices))
    automaton.make_automaton()
    return automaton


def scan_texts(texts: Sequence[str | None]) -> list[list[Span]]:
    """Return the PII spans of each text, sorted by start offset and then by ``RULES`` order.

    A rule never rescans text it has consumed, even after an invalid match. Spans of the same kind
    therefore never overlap, and the runtime is linear in the text length.
    """
    automaton = _build_anchor_automaton()

    def scan_text(text: str) -> list[Span]:
        cursors, matches = [0] * len(RULES), []
        for last_index, (length, rule_indices) in automaton.iter(text):
            anchor_start = last_index + 1 - length
            for rule_index in rule_indices:
                cursor = cursors[rule_index]
                if anchor_start >= cursor and (
                    result := RULES[rule_index].parse(
                        text, anchor_start, last_index + 1, cursor
                    )
                ):
                    start, cursors[rule_index], is_valid = result
                    if is_valid:
                        matches.append((start, rule_index, cursors[rule_index]))
        return [
            (RULES[rule_index].kind, start, end)
            for start, rule_index, end in sorted(matches)
        ]

    return [scan_text(text or "") for text in texts]


def _decode_texts(texts: pa.Array) -> list[str | None]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [None if text is None else text.decode(errors="replace") for text in encoded]


def personal_data_spans(text: Column | str) -> Column:
    """Return an array of PII spans with ``kind``, ``start`` and ``end`` (exclusive, in code points).

    A null text gives an empty array. Spans of different kinds may overlap.
    """
    result_type = "array<struct<kind: string, start: int, end: int>>"
    return map_text_blocks(
        lambda texts: pa.array(scan_texts(_decode_texts(texts)), _SPANS_TYPE),
        result_type,
        text,
    )


def _mask(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, masked_end = [], 0
    for kind, start, end in spans:
        if start >= masked_end:
            parts += text[masked_end:start], f"[{kind.upper()}]"
        masked_end = max(masked_end, end)
    return "".join(parts) + text[masked_end:]


def redact_text(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and take the kind of the first.
    """

    def redact(block: pa.Array) -> pa.Array:
        texts = _decode_texts(block)
        return pa.array(map(_mask, texts, scan_texts(texts)), pa.string())

    return map_text_blocks(redact, "string", text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """Redact the text of every row in ``docs``. If ``n_chars`` is present, recompute it where the text changed."""
    rows = docs.select(F.struct("*").alias("row"), redact_text("text").alias("clean"))
    redacted_row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        is_changed = F.col("clean") != F.col("row.text")
        redacted_row = redacted_row.withField(
            "n_chars",
            F.when(is_changed, F.length("clean")).otherwise(F.col("row.n_chars")),
        )
    return rows.select(redacted_row.alias("row")).select("row.*")
