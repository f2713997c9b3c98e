"""Synthetic test documents and pure-Python reference implementations of the corpus operators."""

import random
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Edge cases: null, empty, blank and short texts, non-Latin scripts, and non-ASCII whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two  words\n",
    "日本語 😀 é\xa0x y \x00 \x1c",
    "\ufeffbom",
]

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA)
    )


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus some with edge-case names and types."""
    extra_columns = {
        name: F.lit("clash") for name in (*names, "row", "KEY", "words", "a.b")
    }
    return rows.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a deterministic list of synthetic words."""
    rng = random.Random(seed)
    syllables = "ta re mi so lu ne ka vo pi du".split()
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(length)
    ]


def load_texts(data_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a SQL query against the sample tables in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).fetchall()


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def spark_hash(type_codes: str, *values: object) -> int:
    """Compute Spark's ``xxhash64``. Each type code is ``s`` for a string, or a ``struct`` format character."""
    state = 42
    for code, value in zip(type_codes, values, strict=True):
        if value is not None:
            state = xxhash.xxh64_intdigest(
                value.encode() if code == "s" else struct.pack(f"<{code}", value), state
            )
    return state - 2**64 * (state >> 63)


def text_hash(text: str | None) -> int:
    """Return the null-safe hash that identifies a text or a source."""
    return spark_hash("si", text, text is None)


def hash_to_unit_interval(hash_value: int) -> float:
    """Map a 64-bit hash to a float in (0, 1)."""
    return ((hash_value % 2**64 >> 12) + 0.5) / 2**52


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return the set of five-word shingles, lowercasing ASCII letters only."""
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_duplicate_groups(rows: Sequence[tuple]) -> list[tuple]:
    """Return each row's id, shingle count, component id and keep flag, using all-pairs Jaccard similarity."""
    sets = [shingles(row[1]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and groups[a] is not groups[b]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ):
            groups[a] |= groups[b]
            for member in groups[a]:
                groups[member] = groups[a]
    group_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), group_id, row[0] == group_id)
        for row, shingle_set, group_id in zip(rows, sets, group_ids)
    ]


def expected_passage_dedup(rows: Sequence[tuple], length: int) -> list[tuple]:
    """Return each row's id, remaining text, repeated and removed word counts, and removed spans via an n-gram index."""
    docs_by_ngram = defaultdict(set)
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(text or "")
        for start in range(len(words) - length + 1):
            docs_by_ngram[" ".join(words[start : start + length])].add(
                (doc_id is None, doc_id)
            )

    results = []
    for doc_id, text in rows:
        matches, words = list(WORD_PATTERN.finditer(text or "")), WORD_PATTERN.findall(
            text or ""
        )
        repeated, removed = set(), set()
        for start in range(len(words) - length + 1):
            doc_keys = docs_by_ngram[" ".join(words[start : start + length])]
            repeated.update(range(start, start + length) if len(doc_keys) > 1 else ())
            removed.update(
                range(start, start + length)
                if min(doc_keys) != (doc_id is None, doc_id)
                else ()
            )
        starts = [matches[i].start() for i in sorted(removed) if i - 1 not in removed]
        spans = tuple(
            zip(
                starts,
                (matches[i].end() for i in sorted(removed) if i + 1 not in removed),
            )
        )
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        results.append((doc_id, text, len(repeated), len(removed), spans))
    return results
