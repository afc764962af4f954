"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Internal and output column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "utf8",
    "doc",
    "start",
    "node",
    "digest",
    "size",
    "spans",
    "score",
    "n_links",
    "kept",
    "a.b",
)

_SYLLABLES = "ka lo mi ren tu vas del or ip quen zé ßu ña bri so fa gul pe".split()


def random_words(n: int, seed: int) -> list[str]:
    """Generate ``n`` random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with all ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and blank texts, null and duplicate ids, and an exact duplicate row."""
    duplicate_row = (905, random_text(60, 905))
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (903, "?!… 🙂"),
        (None, None),
        (None, random_text(40, 903)),
        (904, random_text(50, 904)),
        (904, random_text(50, 906)),
        duplicate_row,
        duplicate_row,
    ]


def find_flagged_ranges(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open index ranges of consecutive true flags."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))
