import re

from ingot.llm import jobs
from ingot.llm.decontamination import find_leaks, remove_contaminated_docs
from tests.llm.corpus import (
    index_by_id,
    documents,
    apply_random_edits,
    generate_text,
    make_shingles,
)
from tests.support import assert_same_rows, load_cached_tables


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force_overlaps(docs, items):
    def build_shingle_sets(rows):
        return [
            (row_id, make_shingles(re.findall(r"\w+", (text or "").lower()), 5))
            for row_id, text in rows
        ]

    item_shingles = build_shingle_sets(items)
    return [
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in build_shingle_sets(docs)
        for item_id, item in item_shingles
        if item and len(item & doc) / len(item) >= 0.5
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    tables = load_cached_tables(sample_dir)
    docs = [(row.doc_id, row.text) for row in tables["documents"]]
    expected = brute_force_overlaps(
        docs, [(row.item_id, row.text) for row in tables["benchmark"]]
    )
    actual = index_by_id(jobs.flag_contaminated_documents(spark, sample_dir))
    leaks = [
        (doc_id, *leak.values())
        for doc_id, row in actual.items()
        for leak in row["leaks"]
    ]
    assert len(actual) == len(docs) and sorted(leaks) == sorted(expected) != []
    assert all(row["contaminated"] == bool(row["leaks"]) for row in actual.values())


def test_detects_full_edited_and_partial_leaks_across_item_sizes(spark):
    sizes = [5, 6, 9, 14, 20, 21, 36, 37, 70, 150, 400, 1500]
    items = [(n, generate_text(f"item {n}", size)) for n, size in enumerate(sizes)]
    passages = [
        passage
        for _, text in items
        for passage in (
            text.upper().replace(" ", ",\n"),
            apply_random_edits(text, 1, 1),
            text[: len(text) * 2 // 3],
            text[: len(text) // 3],
        )
    ]
    docs = [
        (n, f"{generate_text(n, 37 * n)} {text} {generate_text(-n, n % 3)}")
        for n, text in enumerate(passages)
    ]
    expected = brute_force_overlaps(docs, items)
    assert len(expected) > 25
    for index_bytes in (1 << 20, 8000):
        leaks_df = find_leaks(
            documents(spark, docs), benchmark(spark, items), index_bytes=index_bytes
        )
        assert_same_rows(leaks_df, expected)


def test_handles_edge_cases(spark):
    item = generate_text(0, 20)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "too short to tell"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short to tell"),
        (4, f"{generate_text(1, 150_000)} {item}"),
    ]
    rows += [(5, item), (5, item), (None, item), (6, "clean"), (6, "clean")]
    docs_df = documents(spark, rows)
    leaks_df = find_leaks(docs_df, benchmark(spark, items))
    assert_same_rows(leaks_df, brute_force_overlaps(rows, items))
    clean_df = remove_contaminated_docs(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 6, 6]
    assert find_leaks(docs_df, benchmark(spark, [])).count() == 0
    assert find_leaks(documents(spark, []), benchmark(spark, items)).count() == 0
