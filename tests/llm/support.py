"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from random import Random

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "count",
        "digest",
        "identity",
        "copy",
        "levels",
        "draw",
        "noise",
        "tokens",
        "stratum",
    ),
    *(
        "nodes",
        "blocks",
        "layout",
        "outcome",
        "_salt",
        "_bucket",
        "_carried_0",
        "a.b",
        "a b",
    ),
)

_SYLLABLES = "ka lo mi ne ru sa ti vo be du".split()


def prose(rng: Random, num_words: int) -> str:
    """Generate text from random synthetic words, favoring shorter words."""
    lengths = rng.choices((1, 2, 3, 4), (3, 4, 2, 1), k=num_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case (doc_id, text) rows.

    Covers nulls, blanks, a very long text, and duplicate texts, rows and IDs.
    """
    rng = Random(1)
    duplicate_text = prose(rng, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (
            6,
            "İstanbul ΟΔΟΣ e\u0301 no\u00a0break 漢字かな 😀 it's <|endoftext|> \x00\x1c 12",
        ),
        (7, prose(rng, 60_000)),
        (8, "x" * 30_000),
        (9, duplicate_text),
        (10, duplicate_text),
        (10, duplicate_text),
        (11, prose(rng, 70)),
        (11, prose(rng, 90)),
        (None, prose(rng, 60)),
        (None, None),
        (-(2**63), prose(rng, 55)),
        (2**62, prose(rng, 65)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = True
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source.

    If ``clashing`` is true, also add the ``CONFLICTING_COLUMNS``.
    """
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    docs = spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its name as a literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that every column in ``CONFLICTING_COLUMNS`` still has its original value."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
