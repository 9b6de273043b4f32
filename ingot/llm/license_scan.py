"""Detect license notices and license texts in documents.

The winnowed fingerprints of all templates (Schleimer et al., 2003) form an inverted index. Each
three-word shingle of a document is looked up in it, and each hit votes for a template start
position. Where enough votes agree, a banded alignment is run around that position. A few edits can
invalidate all fingerprints, so selected single words vote too: a template's *anchors*, of which
every match contains a known minimum number. The index is serialized with the tasks, so a scan
reads the documents once and needs no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import yaml
from pyspark.sql import DataFrame

from ingot.llm import arrays
from ingot.llm.batches import map_texts
from ingot.llm.frames import texts
from ingot.llm.words import Hashes, word_hashes, word_spans

# Template texts keyed by license and name. Phrases in [brackets] must match in full, without gaps.
Templates = Mapping[str, Mapping[str, str]]

# Caps the size of the index sent to each task. The full SPDX license list uses a fraction of this.
MAX_TEMPLATE_CHARACTERS = 32 << 20
MATCH_TYPE = (
    "struct<license string, template string, coverage double, start int, end int, "
    "spans array<struct<start int, end int>>>"
)

_FINGERPRINT_WORDS = 3
_WIDEST_WINDOW = 4
_MIN_ANCHOR_LENGTH = 4
_MATCH_SCORE, _EDIT_COST = 2, 1


class _Template(NamedTuple):
    license: str
    name: str
    words: np.ndarray
    required: list[range]
    fingerprints: np.ndarray
    positions: np.ndarray
    anchors: np.ndarray
    least_anchors: int
    band: int


class _Alignment(NamedTuple):
    score: int
    coverage: float
    template: _Template
    matched: np.ndarray


def load_bundled_templates() -> Templates:
    """Load the bundled notices and short texts of common software and content licenses."""
    return yaml.safe_load(
        (files(__package__) / "licenses.yaml").read_text(encoding="utf-8")
    )


def scan_licenses(
    docs_df: DataFrame, templates: Templates | None = None, min_coverage: float = 0.6
) -> DataFrame:
    """Return each row's ``doc_id`` and license ``matches``, ordered by position in the text.

    A match includes the fraction of template words found (``coverage``) and the ``spans`` of those
    words between its ``start`` and ``end``, as zero-based character offsets. When matches overlap,
    only the best is kept; ties are broken by template order.

    Null or empty texts have no matches, and long texts are not truncated. Each input row produces
    one output row, even if its id is duplicated or null. Empty input produces no rows.
    """
    templates = load_bundled_templates() if templates is None else templates
    entries = [
        (key, *item) for key, variants in templates.items() for item in variants.items()
    ]
    if not 0 < sum(len(text) for *_, text in entries) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    index = _TemplateIndex(
        [_compile_template(*entry, min_coverage) for entry in entries], min_coverage
    )
    return map_texts(
        texts(docs_df), index.scan, f"doc_id bigint, matches array<{MATCH_TYPE}>"
    )


def align_in_band(
    template: np.ndarray, words: np.ndarray, start: int, band: int
) -> tuple[int, dict[int, int]]:
    """Find the best local alignment within ``band`` of offset ``start`` (banded Smith-Waterman).

    Returns the score and a mapping from matched template positions to positions in ``words``.
    """
    width = 2 * band + 1
    positions = np.add.outer(np.arange(len(template)) + start - band, np.arange(width))
    is_match = words.take(positions, mode="clip") == template[:, None]
    is_match &= (positions >= 0) & (positions < len(words))
    gains = np.where(is_match, _MATCH_SCORE, -_EDIT_COST)
    gap_costs = np.arange(width) * _EDIT_COST
    # Row i + 1 scores the alignments that end at word i of the template. The last column stays 0.
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    for prev_row, row, gain in zip(scores, scores[1:], gains):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + gain, prev_row[1:] - _EDIT_COST), 0
        )
        row[:-1] = np.maximum.accumulate(candidate_scores + gap_costs) - gap_costs

    matched, (i, column) = {}, divmod(int(scores.argmax()), width + 1)
    while score := scores[i, column]:
        if score == scores[i - 1, column] + gains[i - 1, column]:
            i -= 1
            if is_match[i, column]:
                matched[i] = int(positions[i, column])
        elif score == scores[i - 1, column + 1] - _EDIT_COST:
            i, column = i - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), matched


def _compile_template(
    license_id: str, name: str, text: str, min_coverage: float
) -> _Template:
    words = word_hashes(pa.array([text]), punctuation=False)
    shingles = words.shingles(_FINGERPRINT_WORDS)
    if not len(shingles.values):
        raise ValueError(
            f"The template {license_id}/{name} has under {_FINGERPRINT_WORDS} words"
        )
    starts, ends = word_spans(text, punctuation=False)
    required = [
        range(*np.searchsorted(starts, m.span()))
        for m in re.finditer(r"\[[^]]*]", text)
    ]
    # Keep all fingerprints of a short notice; otherwise one changed word could prevent detection.
    selected = shingles.winnow(min(max(len(shingles.values) // 12, 1), _WIDEST_WINDOW))
    index_fields = (
        shingles.values[selected],
        selected,
        *_select_anchors(ends - starts, required, min_coverage),
    )
    return _Template(
        license_id, name, words.values, required, *index_fields, len(starts) // 8 + 1
    )


def _select_anchors(
    lengths: np.ndarray, required: list[range], min_coverage: float
) -> tuple[np.ndarray, int]:
    """Return a template's anchor positions and the minimum number of anchors in any match.

    Anchors come from the required phrases, if any. Otherwise, more words are selected than a match
    can omit. Short words are common in any text, so they are used only if long ones are too few.
    """
    positions = np.array([word for phrase in required for word in phrase])
    max_missing = 0
    if not len(positions):
        positions = np.arange(len(lengths))
        max_missing = len(positions) - max(int(min_coverage * len(positions)), 1)
    count = max(
        np.count_nonzero(lengths[positions] >= _MIN_ANCHOR_LENGTH), max_missing + 1
    )
    return (
        positions[np.argsort(-lengths[positions], kind="stable")[:count]],
        count - max_missing,
    )


class _TemplateIndex:
    """Inverted index from fingerprints and anchors to their templates and positions."""

    def __init__(self, templates: list[_Template], min_coverage: float) -> None:
        self.templates = templates
        self.least_coverage = min_coverage
        self.index = arrays.HashIndex(
            np.concatenate([t.fingerprints for t in templates])
        )
        self.positions = np.concatenate([t.positions for t in templates])
        self.holders = arrays.owners(
            arrays.lengths_to_offsets([len(t.positions) for t in templates])
        )
        self.anchors = arrays.HashIndex(
            np.concatenate([t.words[t.anchors] for t in templates])
        )
        self.anchor_positions = np.concatenate([t.anchors for t in templates])
        self.anchor_holders = arrays.owners(
            arrays.lengths_to_offsets([len(t.anchors) for t in templates])
        )
        self.least_anchors, self.bands = np.array(
            [(t.least_anchors, t.band) for t in templates]
        ).T

    def scan(self, batch: pa.RecordBatch) -> list:
        """Return the document ids and license matches for a batch."""
        words = word_hashes(batch["text"], punctuation=False)
        candidates = defaultdict(list)
        for doc, template_id, start in chain(
            self._by_fingerprints(words), self._by_anchors(words)
        ):
            candidates[doc, template_id].append(start)
        alignments_by_doc = defaultdict(list)
        for (doc, template_id), starts in sorted(candidates.items()):
            for alignment in self._alignments(
                self.templates[template_id], words.of(doc), starts
            ):
                alignments_by_doc[doc].append(alignment)
        matches = [[] for _ in range(batch.num_rows)]
        for doc, alignments in alignments_by_doc.items():
            matches[doc] = _select_best_matches(batch["text"][doc].as_py(), alignments)
        return [batch["doc_id"], matches]

    def _by_fingerprints(self, words: Hashes) -> Iterator[tuple[int, int, int]]:
        """Find (document, template, start) candidates with enough fingerprint votes, best first."""
        shingles = words.shingles(_FINGERPRINT_WORDS)
        hits, entries = self.index.matches(shingles.values)
        docs, positions = shingles.locate(hits)
        votes = docs, self.holders[entries], positions - self.positions[entries]
        # One changed word invalidates up to three fingerprints, so lower the threshold accordingly.
        return _filter_votes_by_support(
            *votes, self.bands, self.least_coverage / 3 * np.bincount(self.holders)
        )

    def _by_anchors(self, words: Hashes) -> Iterator[tuple[int, int, int]]:
        """Find candidates by anchor votes, which may lie at opposite edges of a match's band."""
        hits, entries = self.anchors.matches(words.values)
        docs, positions = words.locate(hits)
        votes = (
            docs,
            self.anchor_holders[entries],
            positions - self.anchor_positions[entries],
        )
        return _filter_votes_by_support(*votes, 2 * self.bands, self.least_anchors)

    def _alignments(
        self, template: _Template, words: np.ndarray, starts: list[int]
    ) -> Iterator[_Alignment]:
        band, visited = template.band, set()
        for start in starts:
            if start in visited:
                continue
            visited.add(start)
            window = words[
                max(start - 2 * band, 0) : start + len(template.words) + 2 * band
            ]
            num_present = sum(
                map(set(window.tolist()).__contains__, template.words.tolist())
            )
            if num_present / len(template.words) < self.least_coverage:
                continue
            # The vote may come from the edge of a match's band, so retry with twice the width.
            for width in (band, 2 * band):
                score, matched = align_in_band(template.words, words, start, width)
                coverage = len(matched) / len(template.words)
                if coverage >= self.least_coverage and _matches_all_phrases(
                    matched, template.required
                ):
                    visited.update(range(start - band, start + band + 1))
                    yield _Alignment(
                        score, coverage, template, np.sort(list(matched.values()))
                    )
                    break


def _filter_votes_by_support(
    docs: np.ndarray,
    template_ids: np.ndarray,
    starts: np.ndarray,
    radius: np.ndarray,
    min_votes: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Keep candidates with their template's ``min_votes`` within ``radius``, most voted first."""
    stride = starts.max(initial=0) - starts.min(initial=0) + radius.max() + 1
    keys = (docs * len(radius) + template_ids) * stride + starts
    keys, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    radius = radius[template_ids[first_indices]]
    min_votes = min_votes[template_ids[first_indices]]
    lower, upper = arrays.lengths_to_offsets(counts)[
        np.searchsorted(keys, [keys - radius, keys + radius + 1])
    ]
    has_support = upper - lower >= min_votes
    selected = first_indices[has_support][
        np.argsort(-counts[has_support], kind="stable")
    ]
    return zip(
        *(column[selected].tolist() for column in (docs, template_ids, starts)),
        strict=True,
    )


def _matches_all_phrases(matched: Mapping[int, int], phrases: list[range]) -> bool:
    """Return whether every phrase is matched in full, with no words inserted."""
    if any(word not in matched for phrase in phrases for word in phrase):
        return False
    return all(
        matched[a] + 1 == matched[b] for phrase in phrases for a, b in pairwise(phrase)
    )


def _select_best_matches(text: str, alignments: list[_Alignment]) -> list[tuple]:
    """Greedily select the best non-overlapping alignments as ``MATCH_TYPE`` tuples."""
    starts, ends = word_spans(text, punctuation=False)
    covered, matches = np.zeros(len(starts), bool), {}
    for _, coverage, template, matched in sorted(
        alignments, key=lambda a: (-a.score, -a.coverage)
    ):
        if not covered[word_range := slice(matched[0], matched[-1] + 1)].any():
            covered[word_range] = True
            runs = arrays.find_run_offsets(matched - np.arange(len(matched)))
            spans = list(
                zip(
                    starts[matched[runs[:-1]]], ends[matched[runs[1:] - 1]], strict=True
                )
            )
            start, end = spans[0][0], spans[-1][1]
            matches[start] = (
                template.license,
                template.name,
                coverage,
                start,
                end,
                spans,
            )
    return [matches[start] for start in sorted(matches)]
