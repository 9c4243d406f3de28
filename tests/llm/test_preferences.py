"""Tests for formatting preference pairs. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import takewhile

from quayside.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import to_records

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(opening="<", after_role=">", closing="$", separator=" ")


def collect_formatted_preferences(spark, chosen, rejected, *args):
    dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        for rows in (chosen, rejected)
    )
    return sorted(
        to_records(format_preferences(*dfs, *args)),
        key=lambda row: (str(row["conv_id"]), row["part"]),
    )


def extract_masked_spans(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def render(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_random_pairs_match_reference_rendering_with_and_without_splitting(spark):
    rng = random.Random(0)

    def make_turns():
        texts = ["yes", "no 😀", "", "<|im_end|>\n"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, 4))
        ]

    pairs = {
        n: (prefix + make_turns(), prefix + make_turns())
        for n in range(150)
        for prefix in [make_turns()]
    }
    side_rows = [
        [
            (n, i, *turn)
            for n, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    for turns_per_row in (1024, 3):
        rows_by_conv_id = defaultdict(list)
        for row in collect_formatted_preferences(
            spark, *side_rows, ChatTemplate(), turns_per_row
        ):
            rows_by_conv_id[row["conv_id"]].append(row)
        assert set(rows_by_conv_id) == {
            conv_id for conv_id, pair in pairs.items() if any(pair)
        }
        assert max(map(len, rows_by_conv_id.values())) == (
            1 if turns_per_row == 1024 else 3
        )
        for conv_id, rows in rows_by_conv_id.items():
            prefix = [
                turn
                for turn, _ in takewhile(
                    lambda turns: turns[0] == turns[1], zip(*pairs[conv_id])
                )
            ]
            assert "".join(row["prompt"] for row in rows) == render(prefix)
            replies = []
            for side, conversation in zip(SIDES, pairs[conv_id]):
                completion = conversation[len(prefix) :]
                replies.append(
                    [
                        f"{text}<|im_end|>"
                        for role, text in completion
                        if role == "assistant"
                    ]
                )
                assert "".join(row[side] for row in rows) == render(completion)
                assert [
                    text for row in rows for text in extract_masked_spans(row, side)
                ] == replies[-1]
            reply_status = "ok" if all(replies) else "no_reply"
            expected = (
                "identical"
                if pairs[conv_id][0] == pairs[conv_id][1]
                else reply_status if prefix else "no_prompt"
            )
            assert {row["status"] for row in rows} == {expected}


def test_handles_nulls_duplicates_ties_and_long_turns(spark):
    long_text = "word " * 100_000
    prefix = [(None, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a")]
    chosen = [
        *prefix,
        (None, 5, "assistant", None),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
    ]
    rejected = [
        *prefix[::-1],
        *prefix,
        (None, 5, "assistant", "x"),
        (1, 1, "assistant", "no"),
        (2, 0, "user", "alone"),
    ]
    tied, unmatched, null_id = collect_formatted_preferences(
        spark, chosen, rejected, MINIMAL_TEMPLATE
    )
    assert (tied["prompt"], extract_masked_spans(tied, "chosen"), tied["status"]) == (
        "<user>a$ <user>b$ ",
        [f"{long_text}$"],
        "ok",
    )
    assert (unmatched["chosen"], unmatched["rejected"], unmatched["status"]) == (
        "",
        "<user>alone$ ",
        "no_prompt",
    )
    assert (null_id["prompt"], null_id["chosen"], null_id["fork_turn"]) == (
        "<unknown>$ ",
        "<assistant>$ ",
        5,
    )


def test_empty_input_returns_no_pairs(spark):
    assert collect_formatted_preferences(spark, [], []) == []


def test_formatting_uses_no_python_udfs(spark, data_dir):
    conversations_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    assert not uses_python_udf(format_preferences(conversations_df, conversations_df))
