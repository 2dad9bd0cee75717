"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = Sequence[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "score kept length piece part row node size count word bits document digest held_out offset "
    "token_ids text_sha256 text_hash component_id quality label key block a.b"
).split()
SYLLABLES = "ta re mi so lu ka ne po di va shi gor ben tal".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(num_words)
    ).rstrip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, special characters, long text, and duplicate rows/IDs."""
    texts = [
        None,
        "",
        " ",
        " \t\r\n\v\f ",
        "one",
        "  Two  leading and three trailing blanks   ",
        "It's 12,345.60 -- isn't it?\r\nYes;\tit\vis\f!",
        "ÉCOLE Straße İstanbul ΟΔΟΣ é ́x no break em space next\u0085line",
        "漢字かな交じり文 🙂🙂 \x00 nul \x1c �",
        "▁ marks ▁▁of the▁vocabulary ▁",
        "<s> </s> <unk> a<|endoftext|>b <0x41>",
        "x" * 3000,
        generate_text(1, 30_000),
        generate_text(2, 40),
        generate_text(2, 40),
    ]
    duplicates = [(100, generate_text(3, 25))] * 3 + [
        (101, generate_text(4, 30)),
        (101, generate_text(5, 30)),
    ]
    id_edge_cases = [
        (None, generate_text(6, 20)),
        (None, None),
        (-7, generate_text(7, 20)),
        (2**62 + 1, generate_text(8, 20)),
    ]
    return [*enumerate(texts), *duplicates, *id_edge_cases]


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    return documents.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
