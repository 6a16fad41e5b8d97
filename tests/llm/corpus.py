"""Small test corpora. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import create_local_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "_id _digest row size words score kept copies start anchor runs spans tile vertex node term origin data piece at"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = "ka lo mi nu pe ré sa to vu wi xa yo zß".split(),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return nulls, blanks, a very long text, duplicate texts, passages and rows, and duplicate and null IDs."""
    passage = generate_text(1, 80)
    original = generate_text(2, 200)
    return [
        (-5, generate_text(3, 70)),
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r "),
        (3, "one"),
        (4, "ONE"),
        (5, "123 !!! \x00"),
        (6, "Émoji 🙂 東京 İ K " * 30),
        (10, original),
        (11, original),
        (12, apply_random_edits(original, 1, 2)),
        (13, original.replace(" ", " \n")),
        (20, f"{generate_text(4, 30)} {passage} {generate_text(5, 30)} {passage}"),
        (21, f"{passage} {generate_text(6, 5)}"),
        (22, "ha " * 300),
        (23, "ha " * 200 + "a" * 500),
        (30, f"{generate_text(7, 50_000)} {passage}"),
        (40, generate_text(8, 90)),
        (40, generate_text(8, 90)),
        (41, generate_text(9, 90)),
        (41, f"{generate_text(9, 90)} too"),
        (None, generate_text(3, 70)),
        (None, generate_text(10, 60)),
        (None, None),
        (2**40, passage),
    ]


def corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in COLLIDING_COLUMN_NAMES), "1 AS `a.b`"
    )


def get_sorted_distinct_documents(
    rows: Iterable[Document],
) -> list[tuple[int | None, str]]:
    """Return the distinct documents sorted by ID (nulls last), then by text hash."""

    def sort_key(document: tuple[int | None, str]) -> tuple:
        doc_id, text = document
        return doc_id is None, doc_id or 0, hashlib.sha256(text.encode()).digest()

    return sorted({(doc_id, text or "") for doc_id, text in rows}, key=sort_key)


def map_results_to_rows(
    rows: Iterable[Document], results: dict[tuple[int | None, str], tuple]
) -> Counter:
    """Return a multiset with one ``(doc_id, *result)`` tuple per input row."""
    return Counter((doc_id, *results[doc_id, text or ""]) for doc_id, text in rows)


def collect_as_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.collect()))
