"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character, and the Viterbi
algorithm tracks only the best score and its token count. The counts match those of the
``Unigram`` model with the ``Metaspace`` pre-tokenizer in the ``tokenizers`` library:

- Spaces are replaced with ``▁``, which starts a new word and is prepended to the text if missing.
- Ties between paths are broken in favour of the longest final piece.
- An out-of-vocabulary character is unknown and scores 10 below the lowest-scoring piece. Consecutive unknown
  characters count as one token, or as one token per UTF-8 byte if byte fallback is enabled.

No Unicode normalisation is applied. A null or empty text has zero tokens.
"""

from __future__ import annotations

import functools
import json
import math
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column

from postloom.llm.arrays import row_sums
from postloom.llm.documents import TextBatchFunction, make_text_udf

WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_CHARS = 64
_PIECE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer vocabulary, where ``scores`` maps each piece to its log probability."""

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load pieces and scores from a SentencePiece ``.model`` file or a ``.json`` file with a ``Unigram`` model."""
        if str(path).endswith(".json"):
            model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
            if model.get("type") != "Unigram":
                raise ValueError(f"{path} has no unigram model, and so no scores")
            return cls(dict(model["vocab"]), model.get("byte_fallback", False))
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        return cls(
            {model.id_to_piece(i): model.get_score(i) for i in normal_ids},
            any(map(model.is_byte, piece_ids)),
        )

    def with_zipf_scores(self) -> Vocabulary:
        """Return a copy with Zipf probabilities (proportional to 1 / rank), for vocabularies whose scores are only ranks.

        This applies to BPE models. With these scores, the counts closely approximate those of the BPE tokenizer.
        """
        ranked = sorted(self.scores, key=self.scores.__getitem__, reverse=True)
        normalizer = sum(1 / rank for rank in range(1, len(ranked) + 1))
        return Vocabulary(
            {
                piece: -math.log(rank * normalizer)
                for rank, piece in enumerate(ranked, 1)
            },
            self.byte_fallback,
        )


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self.characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.remembered = functools.lru_cache(_WORD_CACHE_SIZE)(self.count_word)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, processing each distinct word in the batch only once."""
        normalized = pc.replace_substring(texts.fill_null(""), WORD_START, " ")
        words = pc.split_pattern(normalized, " ")
        encoded = words.flatten().dictionary_encode()
        counts = [
            (
                self.remembered(word)
                if len(word) <= _MAX_CACHED_WORD_CHARS
                else self.count_word(word)
            )
            for word in encoded.dictionary.to_pylist()
        ]
        totals = row_sums(
            np.array(counts)[encoded.indices.to_numpy()], words.offsets.to_numpy()
        )
        # Splitting yields an empty first word when a text is empty or starts with a space, so subtract its tokens.
        has_empty_start = pc.equal(pc.list_element(words, 0), "").to_numpy(False)
        return pa.array(totals - has_empty_start * self.remembered(""))

    def count_word(self, word: str) -> int:
        """Count a word's tokens with Viterbi. Relies on matches being ordered by end position, then longest first."""
        word = WORD_START + word
        if not self.characters.issuperset(word):
            return self._count_with_unknowns(word)
        scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(scores)
        for last_index, (length, score) in self.automaton.iter(word):
            end = last_index + 1
            score += scores[end - length]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[end - length] + 1
        return counts[-1]

    def _count_with_unknowns(self, word: str) -> int:
        """Run Viterbi with an extra transition for each unknown character, tried after the vocabulary pieces."""
        scores = [0.0]
        counts = [0]
        previous_is_unknown = False
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for index, character in enumerate(word):
            best_score, count = -math.inf, 0
            while match and match[0] == index:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                character not in self.characters
                and scores[-1] + self.unknown_score > best_score
            )
            if is_unknown:
                best_score = scores[-1] + self.unknown_score
                count = counts[-1] + (
                    len(character.encode())
                    if self.byte_fallback
                    else not previous_is_unknown
                )
            scores.append(best_score)
            counts.append(count)
            previous_is_unknown = is_unknown
        return counts[-1]


def token_count(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Return the total number of tokens in each text."""
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")

    def build_counter() -> TextBatchFunction:
        return _TokenCounter(vocabulary).count_texts

    return make_text_udf(build_counter, "bigint", _PIECE_BYTES)(text)
