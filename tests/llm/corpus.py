"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tierhouse.llm.words import WORD_PATTERN
from tierhouse.sources.frames import create_local_dataframe
from tierhouse.sources.parquet import get_table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    row key doc version spans cut node first size shard slot epoch target rank score ids stratum
    signals cutoffs group kept n_words n_bytes removed decoded component_id count offset draw
""".split()

_SYLLABLES = "ba ke li mo nu pra ste vi do fa gu ho é ßa ño 語".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def prose(seed: int, words: int) -> str:
    """Generate text from synthetic words and stop words. Deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words using the same pattern as the operators."""
    text = (text or "").encode()
    return re.findall(WORD_PATTERN, (text.lower() if lower else text).decode())


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with zero-based IDs and three sources."""
    rows = [
        (i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


EDGE_CASE_ROWS = [
    (1, prose(1, 60), "en", "a", 1),
    (1, prose(1, 60), "en", "a", 1),
    (1, prose(2, 60), "en", "a", 1),
    (2, prose(1, 60), None, None, None),
    (None, prose(2, 60), "de", "b", 2),
    (None, prose(3, 60), "de", "b", 2),
    (None, None, None, None, None),
    (-5, "", "en", "", 0),
    (6, " \t\r\n\x0b\x0c ", "en", "a", 7),
    (7, None, "en", "b", None),
    (8, "one", "fr", "é", 3),
    (9, prose(4, 60_000), "en", "a", 9),
    (2**63 - 1, "\x00 nul space ▁ 😀 " + prose(5, 30), "en", "b", 5),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blanks, duplicates, a very long text and conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS``, plus a map column with a dot in its name."""
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"meta.data": create_map(lit("k"), lit(1))})


def empty_documents(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the documents schema."""
    return create_local_dataframe(spark, [], DOCUMENTS_SCHEMA)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def reference_component_ids(n_nodes: int, edges: Iterable[Sequence[int]]) -> list[int]:
    """For each node in ``range(n_nodes)``, return the lowest node ID in its connected component."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(component) for component in components]
