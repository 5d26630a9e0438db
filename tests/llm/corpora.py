"""Small synthetic test corpora and reference implementations of shared algorithms."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "en": "th er ing st ou ea wh ly on and".split(),
    "de": "sch ung keit ä ei ch pf ü ge ver".split(),
    "ru": "ст но ов ра ще ли ый пр де ка".split(),
}

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = """row row_id id root lines words form spans bytes found rate copy draw score content doc
    host verdict possible block canonical fingerprint kept vector rank token_ids class_id""".split()


def words(seed: object, num_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    return " ".join(words(seed, num_words, lang))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words of `text` at `positions` with placeholders."""
    return " ".join(
        f"x{mark}x{i}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a DataFrame from texts (numbered from 0) or `(doc_id, text, lang, source)` tuples."""
    full_rows = [
        row if isinstance(row, tuple) else (i, row, "en", "web")
        for i, row in enumerate(rows)
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in full_rows
    ]
    return spark.createDataFrame(
        spark.createDataFrame(rows_with_length, SCHEMA).toArrow()
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that clash with the operators' own, or have edge-case names and types."""
    edge_case_cols = {"a.b": F.create_map(F.lit(1), F.lit(2)), "nothing": F.lit(None)}
    return df.withColumns(
        {**{name: F.lit(f"my {name}") for name in CLASHING_COLUMNS}, **edge_case_cols}
    )


def assert_columns_preserved(rows: Sequence, *output_cols: str) -> None:
    """Assert that every clashing column keeps its value, except for `output_cols`."""
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert {name for name in CLASHING_COLUMNS if row[name] != f"my {name}"} == set(
            output_cols
        )


DUPLICATE_TEXT = generate_text("repeated", 80)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \n\n*** 123\n", "en", None),
    (4, DUPLICATE_TEXT, "en", "web"),
    (4, DUPLICATE_TEXT, "en", "web"),
    (4, generate_text("same id", 60, "de"), "de", "books"),
    (None, generate_text("no id", 70), None, "web"),
    (None, DUPLICATE_TEXT, "en", "books"),
    (-(2**63), "a" * 30_000, "en", "web"),
    (2**63 - 1, generate_text("long", 40_000), "en", "books"),
    (5, "naïve İstanbul 漢字 \U0001f600\u0000 it's\r\n", "en", "web"),
]


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_item != right_item),
                )
            )
    return row[-1]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
