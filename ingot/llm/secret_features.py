"""Feature extraction for the secret scanner's random forest classifier."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise, product

# Minimum and maximum length of the dictionary words to look for in a candidate.
SHORTEST_WORD, LONGEST_WORD = 3, 10
# Maximum number of cues (context and path tokens of labelled findings) used as features.
MAX_CUES = 96

# Lowercase letter, uppercase letter, digit, and anything else.
_CHAR_CLASSES = "aA0-"
_CLASS_BY_CHAR = {
    character: char_class
    for char_class, members in zip(
        "aA0", (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    )
    for character in members
}
# Matches words in prose and in identifiers such as dbPassword or API_KEY.
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def cues(path: str, before: str, after: str) -> set[str]:
    """Extract a candidate's cues: its path words, adjacent words and preceding punctuation."""
    preceding_words = _WORD_PATTERN.findall(before)[-3:]
    tokens_by_category = {
        "path": _WORD_PATTERN.findall(path),
        "before": preceding_words,
        "last": preceding_words[-1:],
        "after": _WORD_PATTERN.findall(after)[:2],
        "sign": set(before[-4:]) & set("=:\"'/@#"),
    }
    return {
        f"{category}:{token.lower()}"
        for category, tokens in tokens_by_category.items()
        for token in tokens
    }


def select_top_cues(cue_sets: Sequence[set[str]], labels: Sequence[bool]) -> list[str]:
    """Select the cues most associated with the label, ranked by chi-squared statistic."""
    total_counts, secret_counts = Counter(), Counter()
    for cue_set, is_secret in zip(cue_sets, labels, strict=True):
        total_counts.update(cue_set)
        secret_counts.update(cue_set if is_secret else ())
    base_rate = sum(labels) / len(labels)
    scores = {
        cue: (secret_counts[cue] - base_rate * count) ** 2 / count
        for cue, count in total_counts.items()
    }
    return sorted(scores, key=lambda cue: (-scores[cue], cue))[:MAX_CUES]


class FeatureExtractor:
    """Computes a candidate's features: length, character transitions, dictionary coverage, cues."""

    def __init__(self, dictionary: Iterable[str], selected_cues: Sequence[str]) -> None:
        self._dictionary = frozenset(dictionary)
        self._cues = selected_cues
        bigram_counts = Counter(
            bigram for word in self._dictionary for bigram in pairwise(word)
        )
        self._pair_weights = {
            bigram: math.log1p(count) for bigram, count in bigram_counts.items()
        }

    def of(self, path: str, before: str, value: str, after: str) -> list[float]:
        candidate_cues = cues(path, before, after)
        length = max(len(value), 1)
        lowercased = value.lower()
        transitions = Counter(
            pairwise(_CLASS_BY_CHAR.get(character, "-") for character in value)
        )
        return [
            len(value),
            -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
            sum(character in string.hexdigits for character in value) / length,
            *(transitions[pair] / length for pair in product(_CHAR_CLASSES, repeat=2)),
            sum(self._pair_weights.get(bigram, 0) for bigram in pairwise(lowercased))
            / length,
            self.covered(lowercased) / length,
            *(float(cue in candidate_cues) for cue in self._cues),
        ]

    def covered(self, value: str) -> int:
        """Count the characters of ``value`` that are covered by a dictionary word."""
        count = covered_end = 0
        for start in range(len(value)):
            min_end = max(start + SHORTEST_WORD, covered_end + 1)
            for end in range(min(start + LONGEST_WORD, len(value)), min_end - 1, -1):
                if value[start:end] in self._dictionary:
                    count = count + end - max(start, covered_end)
                    covered_end = end
                    break
        return count
