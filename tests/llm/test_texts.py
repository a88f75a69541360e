"""Test the byte-level text helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyloom.llm.mixing import word_count
from tallyloom.llm.texts import TextBuffer, extract_terms, iter_block_slices
from tests.llm.support import split_words
from tests.support import rows

COLUMNS = st.lists(
    st.none() | st.text("ab \t\n\r\x00\x1cé Ж漢😀-1", max_size=40), max_size=6
)


def group_spans_by_text(spans):
    strings = spans.strings(np.arange(len(spans.starts))).to_pylist()
    return [
        strings[start:stop] for start, stop in zip(spans.offsets, spans.offsets[1:])
    ]


@given(COLUMNS)
@settings(deadline=None)
def test_words_lines_and_terms_match_python_equivalents(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    filled_texts = [text or "" for text in texts]
    assert group_spans_by_text(TextBuffer(column).words()) == [
        split_words(text) for text in filled_texts
    ]
    assert group_spans_by_text(TextBuffer(column).lines()) == [
        text.split("\n") for text in filled_texts
    ]
    assert group_spans_by_text(extract_terms(column)) == [
        regex.findall(r"[\p{L}\p{N}]+", t.lower()) for t in filled_texts
    ]


@given(st.lists(st.text("a\x00", min_size=1, max_size=26), max_size=40))
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(words):
    hashes = TextBuffer(pa.array([" ".join(words)])).words().hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_block_ends_with_text_that_reaches_size_limit():
    column = pa.array(["a" * size for size in (10, 5_000, 10, 10)])
    assert list(iter_block_slices(column, 2_000)) == [slice(0, 2), slice(2, 4)]


def test_word_count_handles_invalid_utf8(spark):
    # The bytes are corrupt on purpose.
    invalid_df = spark.range(1).select(
        lit(b"a \xff\xc3 b").cast("string").alias("text")
    )
    assert list(rows(invalid_df, word_count())) == [(3,)]
