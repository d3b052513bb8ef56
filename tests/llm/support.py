"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from policylake.catalog import load_sql_statement
from policylake.llm.corpus import SCHEMAS
from policylake.llm.tokenizing import load_tokenizer_definition

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_STOP_WORDS = "the of and to in is that it for was on with".split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si tu va".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "chunk recipe size copies score kept group block words ids start row host path rule verdict"
    " payload content count n_rows toxic odd.name"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words, with about one third stop words."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.35 else rare_word
        return word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": 0,
    } | overrides


EDGE_CASE_DOCUMENTS = [
    make_document(-5, None, lang=None, source=None, n_chars=None),
    make_document(0, ""),
    make_document(1, " \t\r\n\x0b\x0c"),
    make_document(
        2, "Zoë\u00a0naïve  \u2003 日本語。 😀\n\n it's <|endoftext|> \x00 2×3 "
    ),
    make_document(3, generate_text("tie", 60)),
    make_document(4, generate_text("tie", 60), source=None),
    make_document(5, generate_text("repeated", 40)),
    make_document(5, generate_text("repeated", 40)),
    make_document(None, generate_text("no id", 30)),
    make_document(7, "x" * 30_000),
    make_document(2**62, generate_text("long", 40_000)),
]
DOCUMENTS_WITH_IDS = [row for row in EDGE_CASE_DOCUMENTS if row["doc_id"] is not None]


def table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in columns])
    )


def frame(spark: SparkSession, rows: list[dict], name: str = "documents") -> DataFrame:
    """Build a DataFrame coalesced to two partitions, with extra columns to test name collisions."""
    arrow_table = table(name, rows)
    for column in (
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column not in arrow_table.column_names
    ):
        arrow_table = arrow_table.append_column(
            column, pa.array(["mine"] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(2)


def write_corpus(output_dir: Path, **rows_by_table: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def query_sql_records(name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return pa.table(connection.sql(load_sql_statement(name)).order("1")).to_pylist()


def reference_token_ids(
    texts: list[str | None], end_id: int, path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(path))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]
