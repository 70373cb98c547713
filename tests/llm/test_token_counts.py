"""Tests that token counts match a reference unigram tokenizer."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from postloom.llm import queries
from postloom.llm.token_counts import Vocabulary, token_count
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    write_corpus,
)
from tests.support import rows_of, sorted_rows


def make_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    min_score = min(vocabulary.scores.values())
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, min_score) for piece in special_tokens),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_tokenizer_on_ties_and_unknown_characters(
    spark, byte_fallback
):
    rng = random.Random(7)
    subwords = {
        "".join(rng.choices("▁abcé", [1, 4, 4, 4, 1], k=rng.randint(2, 5)))
        for _ in range(80)
    }
    # Scores proportional to piece length make nearly all segmentations tie.
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.2))
        for piece in [*"▁abc", *sorted(subwords)]
    }
    vocabulary = Vocabulary(scores, byte_fallback)
    texts = [
        "".join(rng.choices("abc é😀\n▁", [9, 9, 9, 3, 2, 1, 1, 1], k=size % 90))
        for size in range(600)
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    tokenizer = make_tokenizer(vocabulary)
    for text, count in rows_of(docs.select("text", token_count(vocabulary))):
        assert count == len(tokenizer.encode(text or "").ids), repr(text)


def test_pretrained_vocabulary_counts_match_reference_and_approximate_sentencepiece(
    spark, tmp_path
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_VOCABULARY)
    english = "The committee will publish its findings on 12 March, although several members disagree strongly."
    rows = [(1, english), *EDGE_CASE_ROWS]
    actual = sorted_rows(
        queries.token_counts(spark, write_corpus(tmp_path, rows)).select(
            "doc_id", "n_tokens"
        )
    )
    tokenizer = make_tokenizer(Vocabulary.read(path).with_zipf_scores())
    assert actual == sorted_rows(
        [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows]
    )
    sentencepiece_count = len(
        sentencepiece.SentencePieceProcessor(model_file=path).encode(english)
    )
    assert dict(actual)[1] == pytest.approx(sentencepiece_count, rel=0.1)


def test_reads_unigram_tokenizer_file_and_rejects_bpe(tmp_path):
    Tokenizer(models.Unigram([("<unk>", -9.0), ("a", -1.0)], 0)).save(
        str(tmp_path / "unigram.json")
    )
    assert Vocabulary.read(tmp_path / "unigram.json").scores["a"] == -1.0
    Tokenizer(models.BPE()).save(str(tmp_path / "pairs.json"))
    with pytest.raises(ValueError):
        Vocabulary.read(tmp_path / "pairs.json")
