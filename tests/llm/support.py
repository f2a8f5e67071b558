"""Small synthetic corpora and simple reference tokenization helpers."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row place size kept keep batch spans fingerprint n_words junk counts number target weight "
    "ids content sequence licenses payload digest node vector query"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "No break or\x85separator\x1c here, and a \0 too",
    "ÉCOLE İstanbul ΟΔΟΣ straße é 漢字 🙂",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pé ri so tu ve zo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(id, text[, source])`` rows, with conflicting columns."""
    padded_rows = ((*row, "web")[:3] for row in rows)
    document_rows = [
        (doc_id, text, "xx", source, text and len(text) or 0)
        for doc_id, text, source in padded_rows
    ]
    return with_conflicting_columns(make_df(spark, document_rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "labels"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()
