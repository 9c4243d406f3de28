"""Blocks and words inside a task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.text import split_words, iter_text_blocks
from tests.llm.corpus import lowercase_ascii, make_edge_case_texts, plain_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aB É\t\n\x0b\x1f\x00 😀"), min_size=1))
def test_words_equal_those_of_a_regular_expression(texts):
    words = split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], fold_case=True
    )
    spelled = [
        [word.decode() for word in words.spellings()[ids]]
        for ids in np.split(words.ids, words.bounds[1:-1])
    ]
    assert spelled == [plain_words(lowercase_ascii(text)) for text in texts]


def test_blocks_keep_every_text_whole_however_the_rows_were_batched():
    table = pa.table({"text": make_edge_case_texts() * 3})
    blocks = [
        [
            block["text"].to_pylist()
            for block in iter_text_blocks(table.to_batches(n), 1000)
        ]
        for n in (1, 7, 100)
    ]
    assert blocks[0] == blocks[1] == blocks[2]
    assert len(blocks[0]) > 3
    assert [text for block in blocks[0] for text in block] == make_edge_case_texts() * 3
