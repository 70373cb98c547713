"""PII detection and masking with a skip-chain conditional random field (Sutton and McCallum, 2004).

Regular expressions detect fixed-format PII. The CRF adds names, phone numbers without a country code,
account numbers and secrets. Its nodes are the candidate entity tokens; all other tokens are plain text.
Chain edges link adjacent tokens, and skip edges link case-insensitive mentions of the same token across
the document. A second type of skip edge links similar tokens: a word and its suffixed forms, and numbers with
the same trailing digits. A name identified in one mention, by a title or as part of an e-mail address, thus
propagates to all other mentions, as does a known phone number to its short form. Training learns
corpus-specific lexical and context features to detect entities that have no cue word.

Null or empty text has no spans. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import (
    HashSet,
    to_list_array,
    concat_ranges,
    offsets_to_row_indices,
    mark_run_starts,
    to_struct_array,
)
from postloom.llm.crf import (
    IMPOSSIBLE_LOG_LIKELIHOOD,
    TrainingExample,
    CrfModel,
    FeatureGraph,
)
from postloom.llm.documents import make_text_udf
from postloom.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from postloom.llm.words import (
    TokenizedTexts,
    combine_hashes,
    build_normalization_table,
    concat_utf8,
)

LABELS = ("plain", "name", "telephone", "account", "secret")
PII_KINDS = PATTERN_KINDS + LABELS[1:]
MAX_PASSAGES = 2_000
PASSAGE_CHARACTERS = 4_000

# Cue words that precede an entity, in English, German, French and Spanish.
_ABBREVIATED_TITLES = "mr mrs ms dr prof mme mlle sr sra srta"
_CUE_WORDS = {
    "name": f"{_ABBREVIATED_TITLES} miss sir herr frau monsieur madame señor señora",
    "hint": "dear name contact regards signed nom nombre",
    "telephone": "tel phone telephone mobile cell fax call telefon handy tél téléphone teléfono móvil",
    "account": "account acct iban card ssn passport konto karte compte carte cuenta tarjeta",
    "secret": "password passwd pwd token secret key apikey api_key access_token secret_key passwort contraseña",
}
# Generic forms of address that can be mistaken for names.
_ROLE_WORDS = "all admin client colleague colleagues customer customers department friend friends madam manager member \
office reader sales service staff support team user users"
_CUE_LABELS = {
    word.encode(): label
    for label, words in _CUE_WORDS.items()
    for word in words.split()
}
# Separators allowed between a cue and its entity. Only abbreviations take a full stop; secrets need an assignment.
_COPULA_PATTERN = rb"(?: (?:is|ist|est|es)\b)"
_CUE_SEPARATOR_PATTERNS = {
    "title": re.compile(rb"\.? "),
    "name": re.compile(rb" "),
    "hint": re.compile(_COPULA_PATTERN + rb"?:? "),
    "telephone": re.compile(rb"(?: number)?" + _COPULA_PATTERN + rb"?[.:]? ?\(?"),
    "account": re.compile(
        rb"(?: (?:number|no|nr))?" + _COPULA_PATTERN + rb"?[.:]? ?#?"
    ),
    "secret": re.compile(rb"""["']? ?[:=] ?["']?"""),
}

# Initial weights, as log odds of (name, telephone, account, secret) versus plain text. The prior penalty
# applies only to a token's first mention, so the number of mentions does not bias its label.
_PRIOR_WEIGHTS = {
    "first_mention": (-4, -4, -4, -4),
    "first_mention_in_run": (3, 3, 3, 1),
    "only_digits": (-20, 0, 0, 0),
    "letters_and_digits": (-20, -20, 0, 0),
    "no_digits": (0, -20, -20, 0),
    "long_number": (0, 0, 7, 0),
    "long_mixture": (0, 0, 0, 3),
    "too_few_digits": (0, -20, 0, 0),
    "capitals": (-4, 0, 0, 0),
    "role": (-20, 0, 0, 0),
    "after_hint_cue": (6.5, 0, 0, 0),
    "after_name_cue": (12, 0, 0, 0),
    "after_telephone_cue": (0, 12, 0, 0),
    "after_account_cue": (0, 0, 12, 0),
    "after_secret_cue": (0, 0, 0, 12),
    "in_named_mailbox": (12, 0, 0, 0),
    "in_phone": (0, 12, 0, 0),
    "in_card": (0, 0, 12, 0),
}
# Penalty for an edge whose endpoints have different labels, for adjacent, identical and similar tokens.
_PRIOR_DISAGREEMENT = (-3, -8, -5)
_SLOT_BITS = 17
PRIOR_MODEL = CrfModel(
    unary=np.array([(0, *weights) for weights in _PRIOR_WEIGHTS.values()], float).T,
    pairwise=np.multiply.outer(_PRIOR_DISAGREEMENT, 1 - np.eye(len(LABELS))),
    lexical=np.zeros((len(LABELS), 1 << _SLOT_BITS), np.float32),
)
# Minimum weight at which a feature is reliable enough to substitute for a human annotation.
_STRONG_FEATURE_THRESHOLD = 7
# Features that identify an entity from its context, and the assumed fraction of entities that have one.
_STRONG_FEATURE_MASK = PRIOR_MODEL.unary.max(axis=0) > _STRONG_FEATURE_THRESHOLD
_CUED_FRACTION = 0.5
_STEM_BYTES = 4
_LOCAL_NUMBER_DIGITS = 7

_TOKEN_FOLDING = build_normalization_table(
    "".join(chr(code) for code in range(128) if not re.fullmatch(r"\w", chr(code)))
)
_CUE_HASHES = HashSet(
    np.unique(
        TokenizedTexts.of(pa.array(list(_CUE_WORDS.values())), _TOKEN_FOLDING).hashes
    )
)
_ROLE_HASHES = TokenizedTexts.of(pa.array([_ROLE_WORDS]), _TOKEN_FOLDING).hashes
_NAMED_MAILBOX_PATTERN = re.compile(rb"[A-Za-z]{2,}+[.-][A-Za-z]{2,}+(?=@)")
# Lookup table indexed by a token's first two bytes: whether it starts with a one- or two-byte UTF-8 uppercase letter.
_STARTS_WITH_CAPITAL = np.zeros((256, 256), bool)
for _capital in filter(str.isupper, map(chr, range(0x800))):
    _STARTS_WITH_CAPITAL[tuple(_capital.encode())] = True
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def train_tagger(
    docs: DataFrame,
    max_passages: int = MAX_PASSAGES,
    passage_characters: int = PASSAGE_CHARACTERS,
) -> CrfModel:
    """Train the CRF on up to ``max_passages`` passages, sampled by hash from any position in any text.

    Training is weakly supervised: tokens that follow a cue or fall inside a pattern match are labelled as entities,
    and the rest are only known to have no cue. Each passage is also included with its cue features masked, which
    forces the model to learn from the tokens themselves and their context.
    """
    texts = docs.select("text").filter("text != ''")
    passage_indices = F.sequence(
        F.lit(0), F.floor((F.length("text") - 1) / passage_characters).cast("int")
    )
    passages = texts.select("text", F.xxhash64("text").alias("hash")).select(
        "*", F.explode(passage_indices).alias("number")
    )
    passages = passages.withColumn("hash", F.xxhash64("hash", "number"))
    # Rank only the hashes so that tasks do not transfer passages outside the sample.
    lowest_hashes = (
        passages.select("hash").distinct().orderBy("hash").limit(max_passages)
    )
    sample = passages.filter(
        F.col("hash") <= F.lit(lowest_hashes.agg(F.max("hash")).first()[0])
    )
    passage = F.substring(
        "text", F.col("number") * passage_characters + 1, passage_characters
    )
    sample = sample.select(passage.alias("text")).distinct().toArrow()
    return PRIOR_MODEL.fitted(
        _build_weak_examples(
            _TokenizedBatch.of(sample.sort_by("text")["text"].combine_chunks()).graph
        )
    )


def find_pii_spans(
    tagger: CrfModel = PRIOR_MODEL, text: Column | str = "text"
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) structs, sorted by start and then in ``PII_KINDS`` order.

    All pattern matches are included. Spans of different kinds may overlap.
    """
    return make_text_udf(
        lambda: lambda texts: _TokenizedBatch.of(texts).spans(tagger), _SPANS_SCHEMA
    )(text)


def mask_pii(tagger: CrfModel = PRIOR_MODEL, text: Column | str = "text") -> Column:
    """Replace each PII span with a placeholder for its kind, e.g. ``<email>``. Overlapping spans share one."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = _TokenizedBatch.of(texts).spans(tagger).to_pylist()
        return pa.array(
            list(map(_mask_spans, texts.to_pylist(), spans_per_text)), pa.string()
        )

    return make_text_udf(lambda: mask_batch, "string")(text)


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts.append(f"{text[cursor : span['start']]}<{span['kind']}>")
        cursor = max(cursor, span["end"])
    return text and "".join(parts) + text[cursor:]


def _build_weak_examples(graph: FeatureGraph) -> list[TrainingExample]:
    """Build two weakly labelled examples: the original graph, and a copy with its strong features masked."""
    allowed_labels = (
        PRIOR_MODEL.unary < -_STRONG_FEATURE_THRESHOLD
    ) @ graph.features == 0
    seed_labels = (
        (PRIOR_MODEL.unary >= _STRONG_FEATURE_THRESHOLD) @ graph.features
    ) & allowed_labels
    label_constraints = np.where(
        seed_labels.any(axis=0) & ~seed_labels, IMPOSSIBLE_LOG_LIKELIHOOD, 0.0
    )
    linked_to_cue = (
        seed_labels.any(axis=0)
        | graph.features[list(_PRIOR_WEIGHTS).index("after_hint_cue")]
    )
    src, dst = np.hstack(graph.edges)
    while (frontier := linked_to_cue[src] != linked_to_cue[dst]).any():
        linked_to_cue[src[frontier]] = linked_to_cue[dst[frontier]] = True
    # Entities often appear without a cue, so a missing cue is only weak negative evidence.
    no_cue_penalty = np.outer(
        np.arange(len(LABELS)) > 0, ~linked_to_cue * graph.strength
    ) * math.log(1 - _CUED_FRACTION)
    # For a single mention, the previous word would leak whether a cue was present, so learn it from repeated tokens only.
    *hashed_features, prev_word_feature = graph.hashed
    hashed_features.append(prev_word_feature * (graph.strength < 1))
    masked_graph = graph._replace(
        features=graph.features & ~_STRONG_FEATURE_MASK[:, None], hashed=hashed_features
    )
    return [
        TrainingExample(graph, label_constraints),
        TrainingExample(masked_graph, label_constraints + no_cue_penalty),
    ]


@dataclass(frozen=True)
class _TokenizedBatch:
    """The CRF nodes and pattern matches of a batch of texts. ``starts`` and ``ends`` are node offsets into ``data``."""

    data: np.ndarray
    text_starts: np.ndarray
    matches: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    matched: np.ndarray
    graph: FeatureGraph

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedBatch:
        buffer, text_starts = concat_utf8(texts)
        data = np.frombuffer(buffer, np.uint8)
        words = TokenizedTexts.of_bytes(buffer, text_starts, _TOKEN_FOLDING)
        lengths = words.ends - words.starts
        matches = _find_pattern_matches(buffer, text_starts)
        in_match = {
            kind: _mark_tokens_in_spans(words, matches[matches[:, 2] == index])
            for index, kind in enumerate(PATTERN_KINDS)
        }
        mailboxes = (
            _NAMED_MAILBOX_PATTERN.match(buffer, start, end)
            for start, end, kind in matches.tolist()
            if kind == 0
        )
        in_mailbox = _mark_tokens_in_spans(
            words,
            np.array([match.span() for match in mailboxes if match], np.int64).reshape(
                -1, 2
            ),
        )
        digit_offsets = np.flatnonzero(data - ord("0") < 10)
        n_digits = np.bincount(
            np.searchsorted(words.starts, digit_offsets, "right") - 1,
            minlength=len(lengths),
        )
        is_cue, follows_cue = _find_cues(buffer, words)

        is_candidate = (
            _STARTS_WITH_CAPITAL[data[words.starts], data[words.starts + 1]]
            | (n_digits > 0)
            | follows_cue["secret"]
        )
        nodes = np.flatnonzero(
            is_candidate & ~is_cue & ~in_match["email"] & ~in_match["ip"] | in_mailbox
        )
        starts, ends, lengths, n_digits = (
            values[nodes] for values in (words.starts, words.ends, lengths, n_digits)
        )
        chain_edges = _build_chain_edges(data, starts, ends, n_digits > 0)
        chain_edges = chain_edges[
            :, in_mailbox[nodes[chain_edges[0]]] == in_mailbox[nodes[chain_edges[1]]]
        ]
        tokens = TokenizedTexts(
            words.folded, starts, ends, np.searchsorted(starts, text_starts)
        )
        mention_edges, similarity_edges = _skip_edges(tokens, n_digits)
        first_mention = np.ones(len(nodes), bool)
        in_run = np.zeros(len(nodes), bool)
        first_mention[mention_edges[1]], in_run[chain_edges[1]] = False, True
        run_ids = np.cumsum(~in_run) - 1
        is_all_caps = (data[starts + 1] - ord("A") < 26) & (n_digits == 0)
        features = {
            "first_mention": first_mention,
            "first_mention_in_run": first_mention & in_run,
            "only_digits": n_digits == lengths,
            "letters_and_digits": (n_digits > 0) & (n_digits < lengths),
            "no_digits": n_digits == 0,
            "long_number": (n_digits == lengths) & (lengths >= 14) & (lengths <= 19),
            "long_mixture": (n_digits > 0) & (n_digits < lengths) & (lengths >= 20),
            "too_few_digits": first_mention
            & (np.bincount(run_ids, n_digits)[run_ids] < _LOCAL_NUMBER_DIGITS),
            "capitals": first_mention & is_all_caps,
            "role": np.isin(tokens.hashes, _ROLE_HASHES),
            **{
                f"after_{label}_cue": mask[nodes] for label, mask in follows_cue.items()
            },
            "in_named_mailbox": in_mailbox[nodes],
            "in_phone": in_match["phone"][nodes],
            "in_card": in_match["card"][nodes],
        }
        word_shape = (
            np.minimum(lengths, 24),
            np.ceil(4 * n_digits / lengths),
            is_all_caps,
            data[starts] - ord("A") < 26,
        )
        lexical_hashes = [
            tokens.hashes,
            replace(tokens, ends=np.minimum(starts + 3, ends)).hashes,
            replace(tokens, starts=np.maximum(ends - 3, starts)).hashes,
            combine_hashes(*(part.astype(np.uint64) for part in word_shape)),
            *(_get_neighbor_hashes(words, is_cue, nodes, step) for step in (1, -1)),
        ]
        # Weight each mention by 1 / n_mentions so that frequency alone does not determine the label.
        n_mentions = 1 + np.bincount(mention_edges[0], minlength=len(nodes))
        n_mentions[mention_edges[1]] = n_mentions[mention_edges[0]]
        dense_features = np.array([features[name] for name in _PRIOR_WEIGHTS])
        graph = FeatureGraph(
            dense_features,
            (chain_edges, mention_edges, similarity_edges),
            _hash_feature_slots(lexical_hashes),
            1 / n_mentions.astype(np.float32),
        )
        return cls(
            data,
            text_starts,
            matches,
            starts,
            ends,
            sum(in_match.values())[nodes] > 0,
            graph,
        )

    def spans(self, tagger: CrfModel) -> pa.ListArray:
        """Return the pattern matches, plus each run of chained nodes outside them that shares an entity label."""
        labels = np.where(
            self.matched, 0, tagger.beliefs(self.graph).nodes.argmax(axis=0)
        )
        is_run_start = np.ones(len(labels), bool)
        is_run_start[self.graph.edges[0][1]] = False
        is_run_start |= mark_run_starts(labels)
        runs = np.column_stack(
            (
                self.starts[is_run_start],
                self.ends[np.roll(is_run_start, -1)],
                labels[is_run_start],
            )
        )
        # Except for names, spans under four bytes are too short to identify anyone.
        runs = runs[
            (runs[:, 2] == 1) | (runs[:, 2] > 1) & (runs[:, 1] - runs[:, 0] >= 4)
        ]
        spans = np.vstack((self.matches, runs + (0, 0, len(PATTERN_KINDS) - 1)))
        starts, ends, kinds = spans[np.lexsort((spans[:, 2], spans[:, 0]))].T
        offsets = np.searchsorted(starts, self.text_starts)
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        base_offsets, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_starts[offsets_to_row_indices(offsets)],
                starts,
                ends,
            )
        )
        span_structs = to_struct_array(
            kind=pa.array(PII_KINDS).take(kinds),
            start=starts - base_offsets,
            end=ends - base_offsets,
        )
        return to_list_array(span_structs, offsets)


def _find_pattern_matches(buffer: bytes, text_starts: np.ndarray) -> np.ndarray:
    bounds = text_starts.tolist()
    matches = [
        (text_start + start, text_start + end, kind)
        for text_start, text_end in zip(bounds, bounds[1:], strict=False)
        for start, end, kind in pattern_spans(buffer[text_start:text_end])
    ]
    return np.array(matches, np.int64).reshape(-1, 3)


def _mark_tokens_in_spans(words: TokenizedTexts, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are fully contained in a span."""
    start_indices = np.searchsorted(words.starts, spans[:, 0])
    end_indices = np.searchsorted(words.ends, spans[:, 1], "right")
    in_span = np.zeros(len(words.starts), bool)
    in_span[
        concat_ranges(start_indices, np.maximum(end_indices - start_indices, 0))
    ] = True
    return in_span


def _find_cues(
    buffer: bytes, words: TokenizedTexts
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return a mask of the cue words and, for each label, a mask of the tokens that follow one of its cues."""
    is_cue = np.zeros(len(words.starts), bool)
    is_cue[_CUE_HASHES.find(words.hashes)[0]] = True
    entity_starts = {label: [] for label in _CUE_WORDS}
    for start, end in zip(
        words.starts[is_cue].tolist(), words.ends[is_cue].tolist(), strict=True
    ):
        label = _CUE_LABELS[cue := words.folded[start:end]]
        if separator := _CUE_SEPARATOR_PATTERNS[
            "title" if cue.decode() in _ABBREVIATED_TITLES.split() else label
        ].match(buffer, end):
            entity_starts[label].append(separator.end())
    return is_cue, {
        label: np.isin(words.starts, offsets, kind="sort")
        for label, offsets in entity_starts.items()
    }


def _get_neighbor_hashes(
    words: TokenizedTexts, is_cue: np.ndarray, nodes: np.ndarray, step: int
) -> np.ndarray:
    """Return the hash of the word ``step`` positions from each node, or 0 if that is outside the node's text.

    Cue words also map to 0, because they have dedicated features.
    """
    text_indices = np.searchsorted(words.offsets, nodes, "right") - 1
    neighbors = nodes + step
    is_valid = (
        (neighbors >= words.offsets[text_indices])
        & (neighbors < words.offsets[text_indices + 1])
        & ~is_cue.take(neighbors, mode="clip")
    )
    return words.hashes.take(neighbors, mode="clip") * is_valid


def _hash_feature_slots(hashes_by_feature: list[np.ndarray]) -> list[np.ndarray]:
    return [
        (
            combine_hashes(hashes, np.uint64(feature_index))
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        * (hashes != 0)
        for feature_index, hashes in enumerate(hashes_by_feature)
    ]


def _skip_edges(
    tokens: TokenizedTexts, n_digits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each token's first mention in a text to its later mentions, and to first mentions of similar tokens."""
    lengths = tokens.ends - tokens.starts
    text_indices = offsets_to_row_indices(tokens.offsets).view(np.uint64)

    def build_star_edges(
        nodes: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, first_indices, group_ids = np.unique(
            combine_hashes(hashes, text_indices[nodes]),
            return_index=True,
            return_inverse=True,
        )
        edges = np.array([nodes[first_indices[group_ids]], nodes])
        return keys, nodes[first_indices], edges[:, edges[0] != edges[1]]

    # Exclude short numbers, which repeat by chance.
    eligible_nodes = np.flatnonzero(lengths >= 2 + (n_digits > 0))
    keys, first_mentions, mention_edges = build_star_edges(
        eligible_nodes, tokens.hashes[eligible_nodes]
    )
    numeric_nodes = np.sort(
        first_mentions[
            (n_digits == lengths)[first_mentions]
            & (lengths[first_mentions] >= _LOCAL_NUMBER_DIGITS)
        ]
    )
    digit_suffixes = replace(
        tokens,
        starts=tokens.ends[numeric_nodes] - _LOCAL_NUMBER_DIGITS,
        ends=tokens.ends[numeric_nodes],
    )
    similarity_edges = [build_star_edges(numeric_nodes, digit_suffixes.hashes)[2]]
    key_set = HashSet(keys)
    for suffix_length in (1, 2):
        stemmable_nodes = first_mentions[
            (n_digits[first_mentions] == 0)
            & (lengths[first_mentions] >= _STEM_BYTES + suffix_length)
        ]
        stems = replace(
            tokens,
            starts=tokens.starts[stemmable_nodes],
            ends=tokens.ends[stemmable_nodes] - suffix_length,
        )
        inflected, key_indices = key_set.find(
            combine_hashes(stems.hashes, text_indices[stemmable_nodes])
        )
        similarity_edges.append(
            np.array([first_mentions[key_indices], stemmable_nodes[inflected]])
        )
    return mention_edges, np.hstack(similarity_edges)


def _build_chain_edges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, has_digits: np.ndarray
) -> np.ndarray:
    """Link tokens separated by one space, hyphen or apostrophe, and digit groups separated by number punctuation."""
    gaps = starts[1:] - ends[:-1]
    first_gap_byte = data[ends[:-1]]
    last_gap_byte = data[starts[1:] - 1]
    is_word_separator = (gaps == 1) & np.isin(first_gap_byte, list(b" -'"))
    is_digit_separator = (gaps == 1) & np.isin(first_gap_byte, list(b"./+()"))
    is_bracket_separator = (
        (gaps == 2)
        & np.isin(first_gap_byte, list(b" )"))
        & np.isin(last_gap_byte, list(b" (-"))
    )
    left_nodes = np.flatnonzero(
        is_word_separator
        | has_digits[1:] & has_digits[:-1] & (is_digit_separator | is_bracket_separator)
    )
    return np.array([left_nodes, left_nodes + 1])
