"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in each language's sample, using a
suffix automaton of the sample with one transition per byte. The phrase count is converted to an encoding
cost in bits, which estimates cross entropy, and the language with the lowest cost is selected. The cost
covers a complete encoding: the sample ID, each phrase's position in the sample, the phrase boundaries, and
every byte missing from the sample. This avoids a bias toward small samples.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import lengths_to_offsets, row_sums, to_struct_array
from postloom.llm.documents import TextBatchFunction, make_text_udf
from postloom.llm.words import SPACE, build_normalization_table, concat_utf8
from postloom.operators.joins import join_lookup_table
from postloom.operators.ranking import top_k_per_group
from postloom.storage.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
SAMPLE_ROWS = 500
SAMPLE_BYTES = 1 << 16
# Total size limit across all samples. A worker needs about 200 bytes of transition tables per sample byte.
MODEL_BYTES = 1 << 20
_LETTERS_ONLY = build_normalization_table(
    "".join(chr(code) for code in range(128) if chr(code) not in string.ascii_letters)
)
# Texts are split into lanes of this many bytes for vectorized parsing. Phrases can span lane boundaries.
_LANE_BYTES = 256
# Below this many lanes, sequential parsing is faster than vectorized parsing.
_LANE_COUNT_THRESHOLD = 48
# This byte never occurs in valid UTF-8, so it can safely pad a text's last lane.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton of a language sample, stored as (state, byte, next state) edges. The initial state is 0."""

    language: str
    n_bytes: int
    edges: np.ndarray

    @classmethod
    def of(cls, language: str, sample: bytes) -> SuffixAutomaton:
        """Build the automaton with the online algorithm of Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][byte]
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        return cls(language, len(sample), np.array(edges, np.int32))


class _PhraseParser:
    """Parser backed by a flat transition table. Each entry is 2 * the next state's offset, plus 1 if a phrase starts."""

    def __init__(self, automaton: SuffixAutomaton):
        states, symbols, targets = automaton.edges.T
        alphabet = np.unique(symbols)
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        width = len(alphabet) + 2
        self.symbols = np.full(256, unknown_symbol, np.int32)
        self.symbols[alphabet] = np.arange(len(alphabet))
        self.lacks = self.symbols == unknown_symbol
        self.symbols[_PADDING_BYTE] = padding_symbol
        self.bits_per_phrase = math.log2(automaton.n_bytes + 1)
        restart_row = np.ones(width, np.int32)
        restart_row[self.symbols[symbols[states == 0]]] += (
            2 * width * targets[states == 0]
        )
        restart_row[padding_symbol] = 0
        table = np.tile(restart_row, (targets.max() + 1, 1))
        non_initial = states > 0
        table[states[non_initial], self.symbols[symbols[non_initial]]] = (
            2 * width * targets[non_initial]
        )
        self.table = table.ravel()

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each lane (matrix column). A byte missing from the sample is its own phrase.

        Each lane must start in the previous lane's end state. Lanes are parsed speculatively and reparsed if the
        assumed start state was wrong. Greedy parses synchronize quickly, so reparsing rarely changes the end state.
        """
        start_states = np.zeros(lanes.shape[1], np.int32)
        end_states, phrase_counts = self._parse_side_by_side(lanes, start_states)
        mismatched = np.flatnonzero(start_states[1:] != end_states[:-1]) + 1
        prev_count = math.inf
        while _LANE_COUNT_THRESHOLD < len(mismatched) <= prev_count / 2:
            start_states[mismatched] = end_states[mismatched - 1]
            end_states[mismatched], phrase_counts[mismatched] = (
                self._parse_side_by_side(
                    lanes.take(mismatched, axis=1), start_states[mismatched]
                )
            )
            mismatched, prev_count = np.flatnonzero(
                start_states[1:] != end_states[:-1]
            ) + 1, len(mismatched)
        # Parses never synchronize inside a long phrase or periodic text, so fix those lanes in one sequential pass.
        for lane in mismatched.tolist():
            while (
                lane < len(start_states) and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = self._parse_one(
                    lanes[:, lane], int(start_states[lane])
                )
                lane += 1
        return phrase_counts

    def _parse_side_by_side(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(states)
        for byte_row in lanes:
            entries = self.table.take(states + self.symbols.take(byte_row))
            states = entries >> 1
            phrase_counts += entries & 1
        return states, phrase_counts

    def _parse_one(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table, n_phrases = memoryview(self.table), 0
        for symbol in self.symbols[lane].tolist():
            state, is_phrase_start = divmod(table[state + symbol], 2)
            n_phrases += is_phrase_start
        return state, n_phrases

    def bits_per_byte(
        self,
        data: np.ndarray,
        text_starts: np.ndarray,
        lanes: np.ndarray,
        lane_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return each text's encoding cost per byte. Phrase boundaries cost the binary entropy of the phrase rate."""
        n_bytes = np.maximum(np.diff(text_starts), 1)
        phrase_rate = row_sums(self.count_phrases(lanes), lane_offsets) / n_bytes
        boundary_bits = -sum(
            prob * np.log2(np.where(prob > 0, prob, 1))
            for prob in (phrase_rate, 1 - phrase_rate)
        )
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(self.lacks.take(data)), text_starts)
        )
        return (
            phrase_rate * self.bits_per_phrase + boundary_bits + 8 * n_unknown / n_bytes
        )


def train_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    model_bytes: int = MODEL_BYTES,
) -> list[SuffixAutomaton]:
    """Build one automaton for each non-null ``lang`` with at least one text containing a letter.

    A language's sample is the first ``sample_bytes`` of up to ``sample_rows`` texts, selected by hash.
    Texts longer than 1/16 of ``sample_bytes`` are ranked last. Each sample is also capped at an equal
    share of ``model_bytes``, which bounds driver and worker memory when there are many languages.
    """
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("long", F.octet_length("text") > sample_bytes // 16)
    text_counts = labelled.groupBy("lang", "long").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n_texts")
    )
    text_counts = materialize(text_counts)
    sample_bytes = min(
        sample_bytes,
        model_bytes // max(1, text_counts.select("lang").distinct().count()),
    )
    if sample_bytes < 1:
        raise ValueError(
            "model_bytes and sample_bytes must leave every language at least one byte"
        )
    # Downsample to about twice the sample size first, so each language's task input is independent of corpus size.
    is_candidate = (
        F.pmod(F.xxhash64("text"), F.greatest("n_texts", F.lit(1))) < 2 * sample_rows
    )
    candidates = (
        join_lookup_table(labelled, text_counts, ["lang", "long"])
        .filter(is_candidate)
        .distinct()
    )
    sampled = top_k_per_group(
        candidates, ["lang"], ["long", F.xxhash64("text")], sample_rows
    )

    def build_automaton(rows: pa.Table) -> pa.Table:
        texts = rows.sort_by("rank")["text"].combine_chunks()
        sample = _normalize_texts(texts)[0][:sample_bytes].tobytes()
        edges = SuffixAutomaton.of("", sample).edges
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "n_bytes": [len(sample)],
                "edges": [edges.tobytes()],
            }
        )

    automaton_rows = (
        sampled.groupBy("lang")
        .applyInArrow(build_automaton, "lang string, n_bytes bigint, edges binary")
        .collect()
    )
    return [
        SuffixAutomaton(
            language, n_bytes, np.frombuffer(edges, np.int32).reshape(-1, 3)
        )
        for language, n_bytes, edges in sorted(automaton_rows)
    ]


def detect_language(
    model: list[SuffixAutomaton], text: Column | str = "text"
) -> Column:
    """Return a struct of the detected ``language``, a ``score`` from 0 to 1 and that language's ``bits_per_byte``.

    The score is the relative cost saving over the second-best language or the raw bytes, whichever is cheaper.
    Ties resolve to the first language in sorted order. The result is ``und`` with score 0 if the text is null,
    the text has no letters, or the model is empty.
    """
    languages = np.array(
        [UNDETERMINED_LANGUAGE, *(automaton.language for automaton in model)], object
    )
    sample_sizes = np.array([automaton.n_bytes for automaton in model])
    sample_id_bits = np.log2(sample_sizes.sum() / sample_sizes)[:, None]

    def make_detector() -> TextBatchFunction:
        parsers = [_PhraseParser(automaton) for automaton in model]

        def detect_batch(texts: pa.Array) -> pa.Array:
            data, text_starts = _normalize_texts(texts)
            lanes_and_offsets = _split_into_lanes(data, text_starts)
            bits = sample_id_bits / np.maximum(np.diff(text_starts), 1)
            for language_bits, parser in zip(bits, parsers, strict=True):
                language_bits += parser.bits_per_byte(
                    data, text_starts, *lanes_and_offsets
                )
            bits = np.vstack((bits, np.full((2, len(texts)), np.inf)))
            best, second_best = np.sort(bits, axis=0)[:2]
            is_detectable = pc.match_substring_regex(texts, r"\pL").fill_null(
                False
            ).to_numpy(False) & bool(model)
            language_indices = np.where(is_detectable, bits.argmin(axis=0) + 1, 0)
            return to_struct_array(
                language=pa.array(languages[language_indices], pa.string()),
                score=np.where(
                    is_detectable,
                    np.maximum(1 - best / np.clip(second_best, 1e-12, 8), 0),
                    0.0,
                ),
                bits_per_byte=pa.array(best, mask=~is_detectable),
            )

        return detect_batch

    return make_text_udf(
        make_detector, "language string, score double, bits_per_byte double"
    )(text)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized bytes, with a single space after each word, and each text's start offset."""
    data, text_starts = concat_utf8(pc.utf8_lower(texts))
    normalized = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    is_letter = normalized != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    return normalized[keep_mask], lengths_to_offsets(row_sums(keep_mask, text_starts))


def _split_into_lanes(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lanes, returning a matrix with one column per lane and each text's lane offsets.

    Every text ends with padding, which resets the automaton to its initial state.
    """
    lane_offsets = lengths_to_offsets(np.diff(text_starts) // _LANE_BYTES + 1)
    padded = np.full(lane_offsets[-1] * _LANE_BYTES, _PADDING_BYTE, np.uint8)
    for dest, start, end in np.column_stack(
        (lane_offsets[:-1] * _LANE_BYTES, text_starts[:-1], text_starts[1:])
    ).tolist():
        padded[dest : dest + end - start] = data[start:end]
    return np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T), lane_offsets
