"""Fuzzy matching of short license notices, tolerant of typos, line wrapping and punctuation differences.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. At least one seed must match exactly, so a
single exact search for all seeds finds every candidate. A seed hit locates the notice's start and end to within
``k`` characters, and the whole-word spans in that range are verified by bounded edit distance.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
Texts and notices are normalized to words separated by single spaces. An edit is the insertion, deletion or
substitution of one code point.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.llm.arrays import to_list_array, offsets_to_row_indices, to_struct_array
from postloom.llm.documents import make_text_udf
from postloom.llm.words import PUNCTUATION_TABLE, SPACE


class LicenseNotice(NamedTuple):
    label: str
    phrase: str
    max_edits: int = 0


# Names and boilerplate of common licenses. An exact match is required where one edit would give a different name.
LICENSE_NOTICES = (
    LicenseNotice("mit", "MIT License", 1),
    LicenseNotice(
        "mit", "Permission is hereby granted, free of charge, to any person", 5
    ),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice("apache", "Apache License", 2),
    LicenseNotice("apache", "apache.org/licenses/LICENSE", 2),
    LicenseNotice("apache", "SPDX-License-Identifier: Apache", 2),
    LicenseNotice("gpl", "General Public License", 3),
    LicenseNotice("gpl", "GNU GPL"),
    LicenseNotice("gpl", "SPDX-License-Identifier: GPL"),
    LicenseNotice("lgpl", "Lesser General Public License", 3),
    LicenseNotice("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseNotice("agpl", "Affero General Public License", 3),
    LicenseNotice("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseNotice("gfdl", "GNU Free Documentation License", 3),
    LicenseNotice("mpl", "Mozilla Public License", 3),
    LicenseNotice("epl", "Eclipse Public License", 3),
    LicenseNotice("bsd", "BSD License", 1),
    LicenseNotice("bsd", "Redistribution and use in source and binary forms", 5),
    LicenseNotice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
    LicenseNotice("cc0", "CC0 1.0"),
    LicenseNotice("cc-by", "Creative Commons Attribution", 3),
    LicenseNotice("cc-by", "CC BY 4.0"),
    LicenseNotice("cc-by-sa", "Attribution-ShareAlike", 2),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-nc", "Attribution-NonCommercial", 2),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
    LicenseNotice("cc-by-nd", "Attribution-NoDerivatives", 2),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("proprietary", "All rights reserved", 2),
    LicenseNotice("proprietary", "Alle Rechte vorbehalten", 2),
    LicenseNotice("proprietary", "Tous droits réservés", 2),
    LicenseNotice("proprietary", "Todos los derechos reservados", 3),
)
_MATCH_CACHE_SIZE = 1 << 16
_SCAN_SCHEMA = (
    "n_words bigint, matches array<struct<label: string, phrase: string, start: bigint, end: bigint, "
    "first_word: bigint, n_edits: bigint, likeness: double>>"
)


def scan_licenses(
    text: Column | str = "text", notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> Column:
    """Return a struct of the text's ``n_words`` and its license ``matches``, ordered by position.

    Each match has the notice's ``label`` and ``phrase``, ``start`` and exclusive ``end`` code point offsets in the
    original text, the zero-based ``first_word`` index, ``n_edits``, and ``likeness`` (1 minus edits per
    character). All exact matches are returned. A fuzzy match is dropped if it overlaps a retained match with
    more matching characters; ties prefer fewer edits, then the earlier match, then the shorter one.
    Null or empty texts have no words or matches. Long texts are never truncated.
    """
    notices = tuple(notices)
    if not notices or not all(
        0 <= notice.max_edits < len(_normalize_phrase(notice.phrase))
        for notice in notices
    ):
        raise ValueError(
            "there must be a notice, and each must have more characters than it allows edits"
        )
    return make_text_udf(lambda: LicenseScanner(notices).scan, _SCAN_SCHEMA)(text)


def license_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of ``matches``."""
    return F.sort_array(F.array_distinct(matches["label"]))


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    notice: int
    n_edits: int


class LicenseScanner:
    """Matches notices using one Aho-Corasick automaton for all seeds and one fuzzy regex per notice and edit count."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self.phrases = [_normalize_phrase(notice.phrase) for notice in notices]
        self.patterns = []
        seed_occurrences = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(
            zip(notices, self.phrases, strict=True)
        ):
            n_seeds, literal = notice.max_edits + 1, regex.escape(phrase)
            self.patterns.append(
                [
                    regex.compile(f"(?:{literal}){{e<={edits}}}")
                    for edits in range(n_seeds)
                ]
            )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_occurrences[phrase[start:end]].append((notice_idx, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_occurrences.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()
        self.count_edits = functools.lru_cache(_MATCH_CACHE_SIZE)(self._count_edits)

    def scan(self, texts: pa.Array) -> pa.Array:
        strings = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        raw_starts = np.cumsum([0, *(len(text) + 1 for text in strings)])
        code_points = np.frombuffer(
            _fold_text(" ".join([*strings, ""])).encode("utf-32-le"), "<u4"
        )
        # Keep one space after each word. ``raw_positions`` maps normalized positions back to the original texts.
        in_word = code_points != SPACE
        raw_positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        code_points = code_points[raw_positions]
        text_starts = np.searchsorted(raw_positions, raw_starts)
        word_ends = np.flatnonzero(code_points == SPACE)
        word_offsets = np.searchsorted(word_ends, text_starts)

        normalized = code_points.tobytes().decode("utf-32-le")
        matches = self._strongest(
            set(self._verified(normalized, text_starts)), len(normalized)
        )
        starts, ends, notice_indices, n_edits = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        offsets = np.searchsorted(starts, text_starts)
        rows = offsets_to_row_indices(offsets)
        labels, phrases, _ = zip(*self.notices, strict=True)
        match_structs = to_struct_array(
            label=pa.array(labels).take(notice_indices),
            phrase=pa.array(phrases).take(notice_indices),
            start=raw_positions[starts] - raw_starts[rows],
            end=raw_positions[ends] - raw_starts[rows],
            first_word=np.searchsorted(word_ends, starts) - word_offsets[rows],
            n_edits=n_edits,
            likeness=1
            - n_edits / np.take(list(map(len, self.phrases)), notice_indices),
        )
        return to_struct_array(
            n_words=np.diff(word_offsets), matches=to_list_array(match_structs, offsets)
        )

    def _verified(
        self, normalized: str, text_starts: np.ndarray
    ) -> Iterator[_NoticeMatch]:
        """Yield whole-word spans around each seed hit that stay within one text and the notice's edit limit."""
        bounds, row = text_starts.tolist(), 0
        for hit_pos, occurrences in self.seeds.iter(normalized):
            while bounds[row + 1] <= hit_pos:
                row += 1
            for notice_idx, phrase_pos in occurrences:
                expected_start = hit_pos - phrase_pos
                length = len(self.phrases[notice_idx])
                max_edits = self.notices[notice_idx].max_edits
                for start in range(
                    max(expected_start - max_edits, bounds[row]),
                    min(expected_start + max_edits, hit_pos) + 1,
                ):
                    if normalized[start - 1] != " ":
                        continue
                    for end in range(
                        start + length - max_edits,
                        min(start + length + max_edits + 1, bounds[row + 1]),
                    ):
                        if (
                            normalized[end] == " "
                            and (
                                n_edits := self.count_edits(
                                    notice_idx, normalized[start:end]
                                )
                            )
                            is not None
                        ):
                            yield _NoticeMatch(start, end, notice_idx, n_edits)

    def _count_edits(self, notice_idx: int, candidate: str) -> int | None:
        """Return the edit distance between the notice and ``candidate``, or None if it exceeds ``max_edits``."""
        return next(
            (
                edits
                for edits, pattern in enumerate(self.patterns[notice_idx])
                if pattern.fullmatch(candidate)
            ),
            None,
        )

    def _strongest(
        self, matches: set[_NoticeMatch], n_characters: int
    ) -> list[_NoticeMatch]:
        covered = np.zeros(n_characters, bool)
        selected = []
        for match in sorted(
            matches,
            key=lambda m: (m.n_edits - len(self.phrases[m.notice]), m.n_edits, m),
        ):
            if not match.n_edits or not covered[match.start : match.end].any():
                covered[match.start : match.end] = True
                selected.append(match)
        return sorted(selected)


def _fold_text(text: str) -> str:
    return text.encode().translate(PUNCTUATION_TABLE).decode()


def _normalize_phrase(phrase: str) -> str:
    return " ".join(filter(None, _fold_text(phrase).split(" ")))
