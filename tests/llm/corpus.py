"""Synthetic test data and simple reference implementations of the corpus operators."""

import random
import re
from itertools import combinations

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id size count node row path block offset shard slot start length chars line lines taken "
    "spans digest kept class_id source_id score tokens number features probability a.b"
).split()


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyzéñ"):
    """Generate a text of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for n in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"x{seed}y{n}"], [], [words[pos], f"z{seed}y{n}"]]
        )
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def index_by_id(df, id_col="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words, shingle_size):
    return set(zip(*(words[n:] for n in range(shingle_size))))


def brute_force_components(ids, has_edge):
    """Map each ID to (smallest ID in its connected component, degree) by checking all pairs."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(ids, 0)
    for a, b in combinations(ids, 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                components.update(dict.fromkeys(components[b], components[a]))
    return {node: (min(components[node]), degrees[node]) for node in ids}


def jaccard_components(texts, threshold=0.8):
    tokens_by_id = {
        doc_id: tokenize((text or "").lower()) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: make_shingles(tokens, min(len(tokens), 5))
        for doc_id, tokens in tokens_by_id.items()
    }

    def is_near_duplicate(a, b):
        overlap = len(shingles[a] & shingles[b])
        return (
            overlap > 0
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        )

    return brute_force_components(list(texts), is_near_duplicate)
