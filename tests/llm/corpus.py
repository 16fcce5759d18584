"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.llm.expressions import create_literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ri to mu sha ne yo tsu ki wa".split(),
    "bb": "sch ung keit ber ver ach ü lich zu ö".split(),
    "cc": "ка ни то ще ло ва жу ры до ся".split(),
}
# Names that the operators use for intermediate or output columns.
INTERNAL_COLUMN_NAMES = "row key lines filled position draw offset slice tier arc entry size stream block verdict tree".split()


def generate_text(seed: int, num_words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with the given number of partitions. Rows may omit trailing columns."""
    columns = create_literal_table(spark, [], schema).columns
    return create_literal_table(
        spark, [dict(zip(columns, row, strict=False)) for row in rows], schema
    ).repartition(partitions)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows, partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    long_text = "\n".join(generate_text(seed, 400) for seed in range(130))
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\r\n \n", "aa", "web"),
        (4, "12 + 34 = 46", None, "books"),
        (5, "Ünï cödé \xa0 \u2028 \x1c 😀 İ ǅ \x00 end", "bb", None),
        (6, long_text, "aa", "books"),
        (7, "one\ntwo\nthree\nfour", "aa", "web"),
        (7, "one\ntwo\nthree\nfour", "aa", "web"),
        (7, generate_text(7), "aa", "web"),
        (None, generate_text(8), "aa", "web"),
        (-9, "x", "aa", ""),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})


def preserves_conflicting_columns(df: DataFrame, but: Sequence[str] = ()) -> bool:
    columns = [name for name in INTERNAL_COLUMN_NAMES if name not in but]
    return {tuple(row) for row in df.select(*columns).collect()} == {
        ("mine",) * len(columns)
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        marker in get_physical_plan(df)
        for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
