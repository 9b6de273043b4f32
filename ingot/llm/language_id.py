"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts: each task computes partial counts, and Spark
aggregates them. The log-probability matrix is broadcast, and each batch of texts is scored with one
sparse matrix product. Text is lowercased, and all non-letters are treated as word separators.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, exists, make_valid_utf8

from ingot.llm.arrays import lengths_to_offsets, find_run_offsets
from ingot.session import apply_default_settings

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

# Zero-weight bucket for n-grams that cross a text boundary.
_PADDING_BUCKET = 1 << BUCKET_BITS
# Texts are processed in chunks of at most this many characters, and the results are summed.
_CHUNK_CHARS = 1 << 15
_SPACE, _END = ord(" "), 0


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: labels, log-priors and a bucket-by-language log-probability matrix."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Predict the language of the full text as a struct of ``lang_pred`` and ``score``.

        The score is the posterior probability, temperature-scaled because each character appears
        in ten n-grams. Returns ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages. Ties are broken alphabetically by language.
        """
        broadcast = spark.sparkContext.broadcast(
            (self.log_probabilities, _build_letter_table())
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors

        @arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(log_priors))
            scores = np.zeros(len(texts))
            if len(log_priors):
                has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
                mask = has_letter.to_numpy(zero_copy_only=False)
                log_joint = (log_priors + _log_likelihoods(texts, *broadcast.value))[
                    mask
                ]
                logits = (
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ) / _ngram_overlap_factor()
                best[mask], scores[mask] = log_joint.argmax(axis=1), 1 / np.exp(
                    logits
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(best), scores], ["lang_pred", "score"]
            )

        return identify(make_valid_utf8(text))


def train_language_model(
    labelled_df: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``, without deduplicating.

    A null or empty text contributes only to its language's prior, and a language whose texts have
    no letters is omitted. Empty input produces a model with no languages. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` labels.
    """
    apply_default_settings(labelled_df.sparkSession)
    train_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    train_df = train_df.where("lang IS NOT NULL")
    doc_counts = dict(
        train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    count_ngrams = partial(_count_ngrams, _build_letter_table())
    partial_counts_df = train_df.mapInArrow(
        count_ngrams, "lang string, bucket int, n bigint"
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.full((_PADDING_BUCKET, len(languages)), smoothing)
    counts[totals["bucket"].to_numpy(), lang_indices] += totals["n"].to_numpy()
    log_probabilities = np.pad(np.log(counts / counts.sum(axis=0)), ((0, 1), (0, 0)))
    priors = np.array([doc_counts[language] for language in languages], float)
    log_priors = np.log(priors / priors.sum())
    return LanguageModel(
        tuple(languages), log_priors, log_probabilities.astype(np.float32)
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all in the model. Rows are scored independently and not modified.
    """
    allowed_languages = list(model.languages if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        return prediction.lang_pred.isin(allowed_languages) & (
            prediction.score >= min_score
        )

    # Bind the prediction to a lambda variable so it is evaluated once for both fields.
    return docs_df.where(
        exists(array(model.predict(docs_df.sparkSession, "text")), is_accepted)
    )


def _ngram_overlap_factor() -> int:
    return MAX_NGRAM_LENGTH * (MAX_NGRAM_LENGTH + 1) // 2


def _build_letter_table() -> np.ndarray:
    """Map code points to lowercase letters or spaces. The last entry covers all higher ones."""
    characters = map(chr, range(0x20001))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)


def _sparse_batches(
    texts: pa.Array, letters: np.ndarray
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield batches of text chunks in sparse form: row indices, n-gram buckets and offsets."""
    rows, chunks, buffered_chars = [], [], 0
    for row, scalar in enumerate(texts):
        text = scalar.as_py() or ""
        for start in range(0, len(text), _CHUNK_CHARS):
            rows.append(row)
            chunks.append(f" {text[start : start + _CHUNK_CHARS]}  ")
            if (buffered_chars := buffered_chars + len(chunks[-1])) >= _CHUNK_CHARS:
                yield rows, *_ngram_buckets(chunks, letters)
                rows, chunks, buffered_chars = [], [], 0
    if rows:
        yield rows, *_ngram_buckets(chunks, letters)


def _ngram_buckets(
    chunks: list[str], letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and position, and each chunk's offset."""
    codes = letters.take(
        np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32), mode="clip"
    )
    codes[lengths_to_offsets(list(map(len, chunks)))[1:] - 1] = _END
    is_space = codes == _SPACE
    codes = codes[~(is_space & np.roll(is_space, 1))]
    ends = np.flatnonzero(codes == _END)
    buckets = np.empty((MAX_NGRAM_LENGTH, len(codes)), np.intp)
    hashes = np.ones(len(codes), np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += np.roll(codes, -shift)
        hashes *= 0x9E3779B1
        buckets[shift] = hashes >> 32 - BUCKET_BITS
        buckets[shift, np.subtract.outer(ends, np.arange(shift + 1)).clip(0)] = (
            _PADDING_BUCKET
        )
    buckets[0, codes == _SPACE] = _PADDING_BUCKET
    return buckets, np.concatenate(([0], ends[:-1] + 1))


def _count_ngrams(
    letters: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_PADDING_BUCKET + 1, np.int64))
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        for start, end in pairwise(
            find_run_offsets(sorted_batch["lang"].to_numpy(zero_copy_only=False))
        ):
            bucket_counts = counts[sorted_batch["lang"][start].as_py()]
            for _, buckets, _ in _sparse_batches(
                sorted_batch["text"][start:end], letters
            ):
                np.add.at(bucket_counts, buckets.ravel(), 1)
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts[:_PADDING_BUCKET]).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "bucket": seen,
                "n": bucket_counts[seen],
            }
        )


def _log_likelihoods(
    texts: pa.Array, log_probs: np.ndarray, letters: np.ndarray
) -> np.ndarray:
    totals = np.zeros((len(texts), log_probs.shape[1]))
    for rows, buckets, starts in _sparse_batches(texts, letters):
        position_scores = sum(
            log_probs.take(bucket_ids, axis=0) for bucket_ids in buckets
        )
        np.add.at(
            totals, rows, np.add.reduceat(position_scores, starts, dtype=np.float64)
        )
    return totals
