"""Small document and page tables. All text is synthetic test data."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Column names that the jobs also use internally.
CLASHING_COLUMNS = "row score document kept size taken count host digest payload ids spans label _salt part".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, averaging about 12 per line."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ce",
        "di",
        "fo",
        "gu",
        "hä",
        "ki",
        "lo",
        "mé",
        "nu",
        "pa",
        "ri",
        "so",
        "tu",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  Two  spaces\tand a tab \n\n",
    "non\xa0breaking \u2003 wide \x1c odd \x85 breaks \u2028",
    "nul \x00 byte, � and ▁ marks ▁▁",
    "ﬁne ＦＵＬＬ ①ｶﾞ e\u0301 İ ß 漢字 🙂👩\u200d👩\u200d👧",
    "it's <s> </s> <unk> a<|endoftext|>b  <|endoftext|> we'll 12,345.6",
    "y" * 20_000,
    prose(0, 30_000),
]
# One row per edge-case text, plus a duplicate row and a row with a null id.
EDGE_CASE_ROWS = [
    (doc_id, text, [None, "a", "b"][doc_id % 3])
    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS += [EDGE_CASE_ROWS[5], (None, "no id here", "a")]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns to expose name collisions with a job's internal ones."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
