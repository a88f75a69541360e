"""Test segmentation against a reference Viterbi implementation and the SentencePiece library."""

import os
import random
from collections import Counter
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyloom.llm import max_plus, sentence_pieces, token_counts
from tallyloom.llm.segmentation import find_best_segmentations, with_leading_space
from tallyloom.llm.vocabulary import (
    DEFAULT_MODEL,
    SCORE_SCALE,
    build_vocabulary,
    load_vocabulary,
)
from tallyloom.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows

PIECES = st.dictionaries(
    st.text("ab é", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
)
RANKS = st.dictionaries(
    st.text("abé", min_size=2, max_size=4), st.integers(0, 5), min_size=8
)
TEXTS = st.text("ab é漢", max_size=60) | st.text("ab", max_size=60)
TEXT_WITHOUT_SPACES = "".join(
    random.Random(0).choices(["th", "er", "in", "на"], k=12_000)
)
RECORDS = [
    (n, generate_prose(n, 40 * n, lang), lang, "a")
    for n in range(6)
    for lang in ("en", "de", "ru")
]
RECORDS += [
    *EDGE_CASE_ROWS,
    *[(7, TEXT_WITHOUT_SPACES, None, None)] * 2,
    (8, "thin" * 6_000, None, None),
]


def make_small_vocabulary(scores, ranks=None):
    pieces = dict(enumerate(scores.items(), 256))
    return build_vocabulary(pieces, range(256), 256 + len(pieces), ranks)


def reference_bpe_merge(text, ranks):
    symbols = list(text)
    while (
        min(
            pair_ranks := [ranks.get(a + b, 99) for a, b in pairwise(symbols)],
            default=99,
        )
        < 99
    ):
        pos = pair_ranks.index(min(pair_ranks))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


def tokenize_in_chunks(text, chunk_bytes, vocabulary):
    chunks = max_plus.split_into_chunks(
        text.encode(), chunk_bytes, vocabulary.max_bytes
    )
    states = max_plus.best_states(max_plus.transfer_matrices(chunks, vocabulary))
    trimmed_chunks = max_plus.trim_chunks_to_states(
        chunks, states[:-1], states[1:], vocabulary
    )
    assert b"".join(trimmed_chunks.tolist()) == text.encode()
    return find_best_segmentations(trimmed_chunks, vocabulary).flatten().tolist()


def viterbi(text, vocabulary):
    piece_ids = {piece: i for i, piece in enumerate(vocabulary.pieces.to_pylist())}
    data, best = text.encode(), [(0, [])]
    for end in range(1, len(data) + 1):
        edges = [
            (best[start], piece_ids[data[start:end]])
            for start in range(end)
            if data[start:end] in piece_ids
        ]
        paths = [
            (score + vocabulary.scores[i], [*path, i]) for (score, path), i in edges
        ]
        best.append(max(paths, key=lambda path: path[0]))
    return best[-1]


def whole(text, vocabulary):
    column = with_leading_space(pa.array([text], pa.string()))
    return find_best_segmentations(column, vocabulary)[0].as_py()


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return load_vocabulary(str(model_path))


@given(PIECES, st.lists(TEXTS, max_size=5))
@settings(deadline=None)
def test_trie_segmentation_matches_viterbi_including_ties(scores, texts):
    small_vocab = make_small_vocabulary(scores)
    actual = find_best_segmentations(
        pa.array(texts, pa.string()), small_vocab
    ).to_pylist()
    assert actual == [viterbi(text, small_vocab)[1] for text in texts]


@given(PIECES, TEXTS, st.integers(1, 9))
@settings(deadline=None)
def test_max_plus_scan_finds_optimal_path_for_any_chunk_size(scores, text, chunk_bytes):
    small_vocab = make_small_vocabulary(scores)
    assert (
        small_vocab.scores[tokenize_in_chunks(text, chunk_bytes, small_vocab)].sum()
        == viterbi(text, small_vocab)[0]
    )


@given(RANKS, TEXTS, st.integers(1, 9))
@settings(deadline=None, max_examples=300)
def test_adjacency_constrained_segmentation_matches_bpe_merge(ranks, text, chunk_bytes):
    ranks |= dict.fromkeys("abé", 9)
    small_vocab = make_small_vocabulary(dict.fromkeys(ranks, -1), ranks)
    symbols = reference_bpe_merge(text, ranks)
    expected_pieces = (
        [s.encode()] if s in ranks else map(int.to_bytes, s.encode()) for s in symbols
    )
    ids = find_best_segmentations(pa.array([text]), small_vocab).flatten()
    assert small_vocab.pieces.take(ids).tolist() == list(chain(*expected_pieces))
    assert tokenize_in_chunks(text, chunk_bytes, small_vocab) == ids.tolist()


def test_token_ids_match_sentencepiece_bpe_encoder(model_path, vocabulary):
    rng = random.Random(1)
    processor = SentencePieceProcessor(str(model_path))
    pieces = [piece.decode() for piece in vocabulary.pieces.tolist()[259:]]
    pools = [pieces, pieces[:600], [*" =-.\r\nꙮ", "    ", "===="]]
    texts = ["".join(rng.choices(pool, k=60)) for pool in pools for _ in range(500)]
    actual = find_best_segmentations(with_leading_space(pa.array(texts)), vocabulary)
    assert actual.tolist() == processor.encode(texts)
    long_text = "".join(texts[::10])
    assert tokenize_in_chunks(f" {long_text}", 60, vocabulary) == processor.encode(
        long_text
    )


def test_token_ids_match_sentencepiece_unigram_encoder(model_path, tmp_path):
    vocabulary = load_vocabulary(str(model_path), as_unigram=True)
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(model_path.read_bytes())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score / SCORE_SCALE if piece.type == piece.NORMAL else 0
    (unigram_path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    processor = SentencePieceProcessor(str(unigram_path))
    unigram_vocab = load_vocabulary(str(unigram_path))
    texts = [
        generate_prose(n, 4, lang) for n in range(100) for lang in ("en", "de", "ru")
    ]
    for text in [*texts, "", "  two  spaces\n\tand 😀 ꙮ"]:
        assert (
            whole(text, vocabulary)
            == whole(text, unigram_vocab)
            == processor.encode(text)
        )

    model.normalizer_spec.remove_extra_whitespaces = True
    unigram_path.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="does not keep texts"):
        load_vocabulary(str(unigram_path))


@pytest.mark.parametrize("as_unigram", [True, False])
def test_token_counts_match_encoding_lengths(spark, model_path, as_unigram):
    vocabulary = load_vocabulary(str(model_path), as_unigram)
    docs = with_conflicting_columns(documents(spark, RECORDS))
    counts_df = token_counts.count_tokens(docs, vocabulary)
    expected = Counter(
        (record[0], len(whole(record[1], vocabulary))) for record in RECORDS
    )
    assert rows(counts_df, "doc_id", "n_tokens") == expected
    assert_other_columns_preserved(counts_df, ["n_tokens"])


@pytest.mark.parametrize("sizes", [{}, {"giant_bytes": 0, "chunk_bytes": 150}])
def test_encodings_match_sentencepiece_and_round_trip(
    spark, vocabulary, model_path, sizes
):
    docs = with_conflicting_columns(documents(spark, RECORDS)).withColumn(
        "original", col("text")
    )
    encoded_df = sentence_pieces.encode(docs, vocabulary, **sizes)
    decoded_col = sentence_pieces.decode_token_ids(col("token_ids"), vocabulary)
    actual = encoded_df.select("doc_id", "original", "token_ids", decoded_col).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        record[:2] for record in RECORDS
    )
    processor = SentencePieceProcessor(str(model_path))
    for _, text, ids, decoded_text in actual:
        assert decoded_text == text and (ids is None) == (text is None)
        if text:
            assert ids == (
                whole(text, vocabulary) if "▁" in text else processor.encode(text)
            )
            assert processor.decode(ids) == text
    assert_other_columns_preserved(encoded_df, ["token_ids"])


def test_invalid_token_ids_decode_to_replacement_characters(spark, vocabulary):
    lead_byte_id = int(
        np.flatnonzero([p == b"\xc3" for p in vocabulary.pieces.to_pylist()])[0]
    )
    id_sequences = [
        [1, *whole("hi", vocabulary), 2],
        [None, -1, 10**6],
        [lead_byte_id],
        [],
    ]
    df = create_local_df(spark, [(ids,) for ids in id_sequences], "ids array<int>")
    actual = df.select(
        sentence_pieces.decode_token_ids(col("ids"), vocabulary)
    ).collect()
    assert [text for (text,) in actual] == ["hi", "���", "�", ""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert token_counts.count_tokens(documents(spark, []), vocabulary).collect() == []
    assert sentence_pieces.encode(documents(spark, []), vocabulary).collect() == []
