"""Corpus table schemas and helpers shared by all corpus operators.

Operators select only the columns they need, so extra input columns never cause name collisions.
Null text is treated as empty. Rows with a null id cannot be referenced in results and are dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from policylake.operators.skew import lookup_join
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# In Spark regular expressions, whitespace is the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

# Broadcast up to this many ids (about 100 MB). Above this limit the texts are shuffled.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(Dataset(spark, data_dir).path(name))


def repartition_across_cores(docs: DataFrame) -> DataFrame:
    """Repartition a single-file table across all cores, since it may have only one row group."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores, "doc_id") if len(docs.inputFiles()) == 1 else docs
    )


def coalesce_to_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def select_rows_with_id(
    df: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Select the id and the given columns from rows with a non-null id."""
    return df.filter(col(id_column).isNotNull()).select(
        col(id_column).cast("long"), *columns
    )


def texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and the given columns."""
    return select_rows_with_id(docs, "doc_id", coalesce_to_empty("text"), *columns)


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, text_key: Column
) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept``, deduplicating those with ``n_rows`` above 1.

    The join key is ``doc_id`` and ``text_key``, because one id may have several different texts.
    Only rejected and duplicated keys are joined, which avoids shuffling the texts when they are few.
    """
    join_keys = ["doc_id", "text_key"]
    rejected_or_duplicated = staged(
        verdicts.filter("NOT kept OR n_rows > 1").select(*join_keys, "kept")
    )
    row_struct = struct(*quoted_columns(docs)).alias("row")
    keyed_docs = select_rows_with_id(
        docs, "doc_id", text_key.alias("text_key"), row_struct
    )

    def join_on_keys(lookup_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            keyed_docs,
            lookup_df.select(*join_keys),
            join_keys,
            how,
            MAX_BROADCAST_IDS // 2,
        )

    deduplicated = join_on_keys(
        rejected_or_duplicated.filter("kept"), "left_semi"
    ).dropDuplicates(join_keys)
    return (
        join_on_keys(rejected_or_duplicated, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to allow special characters in their names."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, deterministically by ``doc_id`` hash."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 12) / 2**52
    # Prefilter so that each task does not emit ``limit`` rows of its own.
    candidates = df.filter(sample_key * df.select("doc_id").count() < 1.2 * limit)
    return candidates.orderBy(sample_key).limit(limit)
