"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = (
    *"row_key row score spans n_words n_hit n_removed repeats lang_pred masked_text candidate_rules".split(),
    *"shard slot file position term node holder lane offset _salt _metadata odd.name".split(),
)


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
    return " ".join(words)


def edge_case_rows(text: str) -> list[Row]:
    """Return edge-case rows, including null, empty and blank texts and a duplicate ID.

    `text` appears in a duplicated row, in a row with a null ID, and at the end of a very long document.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, text),
        (9004, text),
        (9004, random_text(-1, 30)),
        (None, text),
        (None, random_text(-2, 30)),
        (None, None),
        (9005, f"{random_text(-3, 40_000)} é😀\0 {text}"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and an extra column for each of `CLASHING_NAMES`."""
    documents = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        3
    )
    return documents.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_extra_columns_kept(result_df: DataFrame, *overwritten_columns: str) -> None:
    row = result_df.first()
    assert {
        row[name] for name in CLASHING_NAMES if name not in overwritten_columns
    } == {"extra"}
