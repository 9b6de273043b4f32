"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``embeddings`` has ``vec_id``,
``embedding`` and ``label``; ``benchmark`` has ``item_id`` and ``text``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, crc32, expr, sort_array, struct

from ingot.llm.decontamination import find_leaks
from ingot.llm.embedding_dedup import cluster_embeddings
from ingot.llm.jaccard_join import cluster_by_jaccard
from ingot.llm.language_id import train_language_model
from ingot.llm.license_scan import scan_licenses
from ingot.llm.line_dedup import remove_repeated_lines
from ingot.llm.mixing import Mix, mix_sources
from ingot.llm.sharding import shard_documents
from ingot.llm.substring_dedup import remove_repeated_passages
from ingot.operators.keyed import lookup_join
from ingot.session import apply_default_settings
from ingot.sources.tables import ParquetTables

SHARDS = 24
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, partitioned across all cores."""
    return ParquetTables(apply_default_settings(spark), data_dir).spread(name)


def cluster_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(table(spark, data_dir, "documents"))


def cluster_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return cluster_embeddings(table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, with the coverage and spans of each match."""
    return scan_licenses(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "array_sort(array_distinct(matches.license)) AS licenses",
        "zeroifnull(array_max(matches.coverage)) AS coverage",
        "matches",
    )


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, and list the matched items."""
    docs = table(spark, data_dir, "documents")
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark"))
    leak_struct = struct("item_id", "shared_shingles", "item_shingles", "containment")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set(leak_struct)).alias("leaks")
    )
    return lookup_join(docs.select("doc_id"), leaks_by_doc, ["doc_id"]).selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "zeroifnull(array_max(leaks.containment)) AS containment",
        "nvl(leaks, array()) AS leaks",
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))


def deduplicate_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier passage."""
    return remove_repeated_passages(table(spark, data_dir, "documents"))


def plan_production_mix(docs: DataFrame) -> Mix:
    """Plan a source mix with a budget of 1.5 times the corpus word count and at most two epochs."""

    def assign_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, assign_weights, budget=1.5, max_epochs=2)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and report the number of words sampled from each document."""
    usage = plan_production_mix(table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict languages for all of them."""
    held_out = expr("(crc32(string(doc_id)) % 5 = 0) IS TRUE").alias("held_out")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    prediction = train_language_model(docs.where("NOT held_out")).predict(spark, "text")
    return docs.withColumn("guess", prediction).select("doc_id", "held_out", "guess.*")


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    docs = table(spark, data_dir, "documents")
    docs_with_checksum = docs.select(
        "doc_id", "text", crc32("text").alias("text_crc32")
    )
    return shard_documents(docs_with_checksum, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )
