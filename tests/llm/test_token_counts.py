"""Validate token counts against the SentencePiece reference implementation."""

import os
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm import transducer as transducer_module
from flowlens.llm.queries import TOKENIZER_FILE
from flowlens.llm.token_counts import (
    compile_tokenizer,
    count_slice_tokens,
    count_tokens,
)
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import create_df


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def assert_exact(model_file, library):
    transducer = compile_tokenizer(model_file)

    def assert_counts_match(texts, chunk_length=96):
        counts = count_slice_tokens(
            transducer, pa.array(texts, pa.string()), chunk_length
        )
        assert counts.tolist() == [len(library.encode(text)) for text in texts]

    return assert_counts_match


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁ab=-.\r\n<s>é")), st.integers(1, 20))
def test_counts_match_for_arbitrary_texts_and_chunk_lengths(
    assert_exact, texts, chunk_length
):
    assert_exact(texts, chunk_length)


def test_counts_match_for_concatenated_vocabulary_pieces(assert_exact, library):
    rng = Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    assert_exact(
        ["".join(rng.choices(pieces, k=8)).replace("▁", "") for _ in range(1_500)]
    )


def test_counts_match_for_repeated_patterns_across_chunk_boundaries(assert_exact):
    patterns = [" ", "a", "=", "ab", "ing", ". "]
    assert_exact(
        [pattern * count + "x" for pattern in patterns for count in range(70)],
        chunk_length=5,
    )
    assert_exact([pattern * 50_001 for pattern in patterns])


def test_counts_match_when_state_cache_is_cleared_between_slices(
    assert_exact, monkeypatch
):
    monkeypatch.setattr(transducer_module, "_STATES_KEPT", 10)
    for seed in range(3):
        assert_exact([generate_text(Random(seed), 300, "cc")])


def test_handles_edge_case_rows_and_conflicting_columns(spark, model_file, library):
    texts = [None, "", " ", "twice", "twice", generate_text(Random(1), 200_000, "bb")]
    docs_df = create_df(
        spark, "doc_id long, text string", [(None, text) for text in texts]
    )
    counted_rows = count_tokens(
        add_conflicting_columns(docs_df, ["n_tokens"]), model_file
    ).collect()
    assert [row.n_tokens for row in counted_rows] == [
        len(library.encode(text or "")) for text in texts
    ]
    assert count_tokens(documents(spark, []), model_file).isEmpty()


def test_rejects_model_that_trims_whitespace(library, tmp_path):
    # These bytes enable the normalizer's remove_extra_whitespaces option.
    model_proto = library.serialized_model_proto() + b"\x1a\x02\x20\x01"
    (tmp_path / "trimming.model").write_bytes(model_proto)
    with pytest.raises(ValueError, match="no normalisation"):
        compile_tokenizer(str(tmp_path / "trimming.model"))
