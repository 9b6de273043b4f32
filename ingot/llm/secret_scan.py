"""Detect credentials in documents, using a random forest to filter out false positives.

High-recall regexes select candidates: values assigned to names such as ``password``, passwords in
URLs, and any long run of characters typical of keys. Most candidates are placeholders, checksums
or long words, which a random forest trained on labelled findings separates from real secrets. The
scan reads the documents once and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from ingot.llm import secret_features
from ingot.llm.arrays import lengths_to_offsets
from ingot.llm.batches import rows_to_columns, map_batches, map_texts
from ingot.llm.frames import materialize_rows, texts
from ingot.llm.secret_features import FeatureExtractor

# Columns that describe a candidate. Labelled findings also have ``is_secret``.
CONTEXT_COLUMNS = ("path", "before", "value", "after")
CANDIDATE_SCHEMA = "doc_id bigint, kind string, start int, end int, " + ", ".join(
    f"{name} string" for name in CONTEXT_COLUMNS
)
# Regex per candidate kind, most specific first. Each has a single group that captures the value.
PATTERNS = {
    "assignment": (
        r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?)"
        r"""["']?[ \t]{0,8}(?::=|=>|[=:])[ \t]{0,8}["']?([^\s"',;]{4,})"""
    ),
    "url_password": r"://[^\s/:@]+:([^\s/@]{3,})@",
    "long_token": r"([A-Za-z0-9+/_-]{20,})",
}
# Characters of same-line context kept on each side of a candidate.
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the feature extractor used to train it."""

    features: FeatureExtractor
    forest: RandomForestClassificationModel

    def judge(self, candidates_df: DataFrame) -> DataFrame:
        """Add each candidate's ``probability`` of being a secret. Requires ``CONTEXT_COLUMNS``."""
        features_df = candidates_df.select(
            struct("*").alias("row"), _feature_vector(self.features)
        )
        scored_df = self.forest.transform(features_df)
        row = col("row").withField("probability", vector_to_array("probability")[1])
        return scored_df.select(row.alias("row")).select("row.*")


def scan_secrets(
    docs_df: DataFrame,
    model: SecretFilter,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate, flagged ``is_secret`` if ``probability >= threshold``.

    Each row has the ``doc_id``, the pattern's ``kind``, and the value's zero-based ``start`` and
    ``end`` character offsets, but never the value itself. ``path_col`` names the column holding
    the document's source path; null paths are treated as empty.

    Null or empty texts have no candidates, and long texts are scanned in full. Rows are scanned
    independently, even if their IDs are duplicated or null. Empty input produces empty output.
    """
    scored_df = model.judge(find_candidates(docs_df, path_col)).drop(*CONTEXT_COLUMNS)
    return scored_df.withColumn("is_secret", col("probability") >= threshold)


def find_candidates(docs_df: DataFrame, path_col: str | None = None) -> DataFrame:
    """Extract candidates for labelling as ``CANDIDATE_SCHEMA`` rows, including their raw values."""
    source_path = make_valid_utf8(
        (col(path_col) if path_col else lit(None)).cast("string")
    )
    return map_texts(
        texts(docs_df, source_path.alias("path")), _candidates, CANDIDATE_SCHEMA
    )


def train_secret_filter(
    findings_df: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on findings with ``CONTEXT_COLUMNS`` and an ``is_secret`` label.

    Training uses a seeded sample of at most ``max_findings`` rows. Findings with a null label or
    value are dropped, and other nulls become empty strings. Both classes must be present.
    """
    labelled_df = findings_df.select(*CONTEXT_COLUMNS, col("is_secret").cast("boolean"))
    valid_df = labelled_df.dropna(subset=["value", "is_secret"]).fillna("")
    sample = (
        valid_df.orderBy(xxhash64(*valid_df.columns, lit(seed)))
        .limit(max_findings)
        .toArrow()
    )
    paths, left_contexts, _, right_contexts, labels = sample.to_pydict().values()
    if len(set(labels)) < 2:
        raise ValueError(
            "Training needs findings that are secrets and findings that are not"
        )
    cue_sets = list(map(secret_features.cues, paths, left_contexts, right_contexts))
    extractor = FeatureExtractor(
        dictionary, secret_features.select_top_cues(cue_sets, labels)
    )
    sample_df = findings_df.sparkSession.createDataFrame(sample)
    training_df = sample_df.select(
        _feature_vector(extractor), col("is_secret").cast("double").alias("label")
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    # Copy the model to drop its training summary, whose session cannot be serialized to tasks once
    # it has observed a metric.
    return SecretFilter(extractor, classifier.fit(materialize_rows(training_df)).copy())


def build_corpus_dictionary(docs_df: DataFrame, vocab_size: int = 20_000) -> list[str]:
    """Return the corpus's ``vocab_size`` most frequent words (lowercased, ASCII letters only)."""
    counts_df = map_batches(
        texts(docs_df).select("text"), _count_words, "word string, n bigint"
    )
    totals_df = materialize_rows(counts_df.groupBy("word").agg(F.sum("n").alias("n")))
    # Without a minimum count filter, every task would send its own top words to the final task.
    histogram = totals_df.groupBy("n").count().orderBy(desc("n")).take(vocab_size)
    cumulative_counts = zip(
        histogram, accumulate(row["count"] for row in histogram), strict=True
    )
    frequent_df = totals_df.where(
        col("n") >= next((row.n for row, n in cumulative_counts if n >= vocab_size), 0)
    )
    return (
        frequent_df.orderBy(desc("n"), "word")
        .limit(vocab_size)
        .toArrow()["word"]
        .to_pylist()
    )


def _count_words(batch: pa.RecordBatch) -> list[pa.Array]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
    counts = pc.value_counts(tokens)
    word_pattern = (
        f"^[a-z]{{{secret_features.SHORTEST_WORD},{secret_features.LONGEST_WORD}}}$"
    )
    words = pc.ascii_trim(counts.field("values"), ".,;:!?\"'()")
    is_valid = pc.match_substring_regex(words, word_pattern)
    return [words.filter(is_valid), counts.field("counts").filter(is_valid)]


def _candidates(batch: pa.RecordBatch) -> list[tuple]:
    """Extract candidates, prefiltering with Arrow's linear-time regex so Python scans few lines."""
    doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    lines = doc_lines.flatten()
    doc_indices = doc_lines.value_parent_indices().to_numpy()
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = line_starts[:-1] - line_starts[doc_lines.offsets.to_numpy()[doc_indices]]
    doc_ids = batch["doc_id"].to_pylist()
    paths = batch["path"].to_pylist()
    candidates = []
    for i in np.flatnonzero(
        pc.match_substring_regex(lines, "|".join(PATTERNS.values()))
    ):
        line = lines[i].as_py()
        doc_idx = doc_indices[i]
        offset = offsets[i]
        for kind, start, end in _matches(line):
            before = line[max(start - CONTEXT_CHARS, 0) : start]
            context = (
                paths[doc_idx],
                before,
                line[start:end],
                line[end : end + CONTEXT_CHARS],
            )
            candidates.append(
                (doc_ids[doc_idx], kind, offset + start, offset + end, *context)
            )
    return rows_to_columns(candidates)


def _matches(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield the kind, start and end of each value. Matched text is masked from later patterns."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, line):
            yield kind, *match.span(1)
        line = re.sub(pattern, lambda match: " " * len(match[0]), line)


def _feature_vector(extractor: FeatureExtractor) -> Column:
    @arrow_udf("array<double>")
    def extract_features(
        path: pa.Array, before: pa.Array, value: pa.Array, after: pa.Array
    ) -> pa.Array:
        columns = (
            column.fill_null("").to_pylist() for column in (path, before, value, after)
        )
        return pa.array(list(map(extractor.of, *columns)), pa.list_(pa.float64()))

    return array_to_vector(extract_features(*CONTEXT_COLUMNS)).alias("features")
