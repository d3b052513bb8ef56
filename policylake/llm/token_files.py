"""Read and write token ids as Huffman-coded binary files, sorted by ascending ``doc_id``.

All files share one Huffman code, built from corpus-wide token counts. The output folder holds the
token files and an ``index.parquet`` manifest, which is written last. All numbers are little-endian.

    file    magic "PLTOKH01", u32 vocabulary size, u8 code length per token id, blocks
    block   u32 document count, u32 checkpoint count, u32 word count, u32 CRC-32 of the body,
            i64 doc_ids, u32 token count per document, u64 checkpoints, u32 words

Each block holds complete documents and can be decoded independently.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from policylake.llm.corpus import read_table
from policylake.llm.files import (
    create_folder,
    open_file,
    published_file,
    task_file_name,
)
from policylake.llm.huffman import HuffmanCode, compute_code_lengths
from policylake.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    split_text_batches,
    select_valid_utf8_texts,
)
from policylake.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    text_encoder,
    load_tokenizer_definition,
)
from policylake.llm.words import split_bytes
from policylake.operators.ordered import running_sum, with_window_measures
from policylake.sources.folders import Draft, make_folder, glob_paths, work_folder

_MAGIC = b"PLTOKH01"
_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<IIII")
_BLOCK_DTYPES = tuple(map(np.dtype, ("<i8", "<u4", "<u8", "<u4")))
_INDEX_SCHEMA = (
    "file string, first_doc_id long, documents long, tokens long, bytes long"
)
_TOKEN_COUNTS_SCHEMA = "file string, id long, count long"
_STAGED_BLOCK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.large_list(pa.uint32())}
)
# Tokenization dominates the runtime, so trade some memory for speed here.
_SLICE_BYTES = 3 << 20
_WORD_MEMORY_BYTES = 80 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_code_bits: int = 18,
) -> None:
    """Tokenize texts, append ``end_id`` and write one file per shuffle partition to a new folder.

    A null or empty text is encoded as just ``end_id``, and a very long text gets its own block.
    Duplicate rows are kept; rows with the same ``doc_id`` are ordered by text. Empty input produces
    an empty index. Rows with a null ``doc_id`` and extra columns are ignored.

    Each text is tokenized only once. Token ids are staged in a hidden subfolder until they are all
    counted and the Huffman code is built. Staging takes about as much space as the final files.
    """
    spark = docs.sparkSession
    folder = create_folder(spark, folder)
    encode = partial(_encoded, load_tokenizer_definition(tokenizer_path), end_id)
    sorted_docs = (
        select_valid_utf8_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with Draft(spark, folder) as draft:
        make_folder(spark, draft.path)
        stage = partial(_stage_ids, encode, draft.path)
        map_batches(sorted_docs, stage, _TOKEN_COUNTS_SCHEMA).write.parquet(
            f"{draft.path}/tallies.parquet"
        )
        token_counts = spark.read.schema(_TOKEN_COUNTS_SCHEMA).parquet(
            f"{draft.path}/tallies.parquet"
        )
        code_lengths = compute_code_lengths(
            _sum_token_counts(token_counts, end_id), max_code_bits
        )
        # Every file contains end_id, so filtering on it gives exactly one row per file.
        file_names = token_counts.filter(col("id") == end_id).select("file")
        files = file_names.repartition(max(file_names.count(), 1))
        write = partial(_write_files, code_lengths, draft.path, folder)
        map_batches(files, write, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index.parquet"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and ``ids`` packed as u32."""
    (folder,) = glob_paths(spark, folder)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index.parquet")
    files = with_window_measures(
        index.withColumn("folder", lit(folder)),
        ["folder"],
        ["first_doc_id"],
        end=running_sum(col("tokens")),
    ).selectExpr("concat(folder, '/', file) AS address", "end - tokens AS start")
    return map_batches(
        files.repartition(max(index.count(), 1)),
        _read_files,
        "doc_id long, start long, ids binary",
    )


def _encoded(
    definition: str, end_id: int, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokenize documents in small batches, yielding (doc ids, token ids, document offsets)."""
    for batch in split_text_batches(batches, _SLICE_BYTES):
        encoder = text_encoder(definition, _WORD_MEMORY_BYTES)
        yield batch["doc_id"].to_numpy(), *encoder.encode(batch["text"], end_id)


def _stage_ids(encode: partial, staging: str, batches: Batches) -> Batches:
    """Stage a partition's blocks as an Arrow stream and yield the count of each token id in it."""
    blocks = encode(batches)
    if (first_block := next(blocks, None)) is None:
        return
    name = task_file_name(".tokens")
    counts = np.zeros(0, np.int64)
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with (
        published_file(f"{staging}/{name}.arrows") as file,
        pa.ipc.new_stream(file, _STAGED_BLOCK_SCHEMA, options=options) as stream,
    ):
        for doc_ids, ids, offsets in chain([first_block], blocks):
            ids_by_doc = pa.LargeListArray.from_arrays(offsets, ids)
            stream.write_batch(
                pa.record_batch([doc_ids, ids_by_doc], _STAGED_BLOCK_SCHEMA)
            )
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
    used_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "file": pa.repeat(name, len(used_ids)),
            "id": used_ids,
            "count": counts[used_ids],
        }
    )


def _read_staged_blocks(path: str) -> Iterator[tuple[np.ndarray, ...]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    with open_file(path) as file:
        for block in pa.ipc.open_stream(file, options=options):
            arrays = block["doc_id"], block["ids"].values, block["ids"].offsets
            yield tuple(array.to_numpy() for array in arrays)


def _sum_token_counts(token_counts: DataFrame, end_id: int) -> np.ndarray:
    # Safe to collect: there is at most one row per token id in the vocabulary.
    totals = token_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(totals["id"].to_numpy().max(initial=end_id) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _write_files(
    lengths: np.ndarray, staging: str, folder: str, batches: Batches
) -> Batches:
    for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        index_entry = _write_file(
            lengths, f"{folder}/{name}", _read_staged_blocks(f"{staging}/{name}.arrows")
        )
        yield pa.RecordBatch.from_pylist([{"file": name, **index_entry}])


def _write_file(
    lengths: np.ndarray, path: str, blocks: Iterator[tuple[np.ndarray, ...]]
) -> dict[str, int]:
    code = HuffmanCode(lengths)
    first_block = next(blocks)
    index_entry = {"first_doc_id": int(first_block[0][0]), "documents": 0, "tokens": 0}
    with published_file(path) as file:
        file.write(_FILE_HEADER.pack(_MAGIC, len(lengths)) + lengths.tobytes())
        for doc_ids, ids, offsets in chain([first_block], blocks):
            words, checkpoints = code.encode(ids)
            sections = zip(
                (doc_ids, np.diff(offsets), checkpoints, words), _BLOCK_DTYPES
            )
            body = b"".join(
                section.astype(dtype).tobytes() for section, dtype in sections
            )
            sizes = len(doc_ids), len(checkpoints), len(words)
            file.write(_BLOCK_HEADER.pack(*sizes, zlib.crc32(body)) + body)
            index_entry["documents"] += len(doc_ids)
            index_entry["tokens"] += len(ids)
        index_entry["bytes"] = file.tell()
    return index_entry


def read_blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (doc ids, token ids, offsets) per block. Raise ``ValueError`` if the file is corrupt."""
    with open_file(path) as file:

        def read_exact(size: int) -> bytes:
            if size > file.size() - file.tell():
                raise ValueError(f"{path} is cut short")
            return file.read(size)

        magic, vocab_size = _FILE_HEADER.unpack(read_exact(_FILE_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        code = HuffmanCode(np.frombuffer(read_exact(vocab_size), np.uint8))
        while file.tell() < file.size():
            num_docs, *sizes, checksum = _BLOCK_HEADER.unpack(
                read_exact(_BLOCK_HEADER.size)
            )
            section_specs = zip((num_docs, num_docs, *sizes), _BLOCK_DTYPES)
            sections = [
                read_exact(count * dtype.itemsize) for count, dtype in section_specs
            ]
            if zlib.crc32(b"".join(sections)) != checksum:
                raise ValueError(
                    f"{path} has a damaged block before byte {file.tell()}"
                )
            doc_ids, doc_lengths, checkpoints, words = map(
                np.frombuffer, sections, _BLOCK_DTYPES
            )
            offsets = sizes_to_offsets(doc_lengths)
            yield doc_ids, code.decode(words, checkpoints, offsets[-1]), offsets


def _read_files(batches: Batches) -> Batches:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = file["start"]
        for doc_ids, ids, offsets in read_blocks(file["address"]):
            packed_ids = split_bytes(
                ids.astype(TOKEN_ID_DTYPE, copy=False),
                offsets * TOKEN_ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "ids": packed_ids.cast(pa.binary()),
                }
            )
            start += offsets[-1]


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = work_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, end_id=2)
    return read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
