"""Secret detection with regex patterns, plus a conditional random field (CRF) for what they miss.

The CRF tagger runs on every line of every text. It is trained on a bounded sample of passages from
the corpus, labelled by the patterns and augmented with synthetic credentials and hard negatives.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    size,
    substring,
    transform,
)

from policylake.llm.corpus import bounded_sample, read_table
from policylake.llm.crf import BEGIN, INSIDE, LinearChainCRF, fit_tagger
from policylake.llm.secret_examples import Example, generate_synthetic_examples
from policylake.llm.secret_features import (
    AFTER_SPACE_FEATURES,
    FEATURE_COUNT,
    TokenBatch,
)
from policylake.llm.tasks import (
    Batches,
    map_batches,
    split_text_batches,
    select_valid_utf8_texts,
)

# Secret kind -> (regex whose last capture group is the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED_KIND = "tagged"

_KINDS = (*PATTERNS, TAGGED_KIND)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_PASSAGE_CHARACTERS = 60


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    pattern, min_length = PATTERNS[kind]
    return (
        match
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )


def fit_secret_tagger(docs: DataFrame, max_examples: int = 3_000) -> LinearChainCRF:
    """Train the tagger on ``max_examples`` short passages from at most that many documents."""
    start = pmod(
        F.hash("doc_id"), greatest(length("text") - _PASSAGE_CHARACTERS, lit(1))
    )
    passage = substring("text", start + 1, lit(_PASSAGE_CHARACTERS))
    sample = bounded_sample(
        select_valid_utf8_texts(docs).withColumn("text", passage), max_examples
    )
    passages = [
        (text, [match.span(1) for kind in PATTERNS for match in _matches(kind, text)])
        for _, text in sample.collect() or [(None, "")]
    ]
    return fit_tagger_from_examples(generate_synthetic_examples(passages, max_examples))


def fit_tagger_from_examples(examples: list[Example]) -> LinearChainCRF:
    """Train the tagger on texts labelled with secret spans, given as code point offsets."""
    tokens = TokenBatch(pa.array([text for text, _ in examples]))
    tags = np.zeros(len(tokens.words.codes), np.int8)
    for text_offset, (text, spans) in zip(tokens.text_offsets, examples):
        for span in spans:
            byte_offsets = [text_offset + len(text[:pos].encode()) for pos in span]
            start_token, end_token = np.searchsorted(tokens.words.starts, byte_offsets)
            tags[start_token:end_token] = INSIDE
    can_start_span = np.append(True, tags[:-1] != INSIDE)
    can_start_span[tokens.line_offsets[:-1]] = True
    tags[can_start_span & (tags == INSIDE)] = BEGIN
    return fit_tagger(
        tokens.features, tokens.line_offsets, tags, FEATURE_COUNT, AFTER_SPACE_FEATURES
    )


def predict_spans(
    tagger: LinearChainCRF, texts: pa.Array
) -> list[tuple[int, int, int]]:
    """Return (text index, start, end) for each predicted span, with offsets in code points."""
    tokens = TokenBatch(texts)
    tags = tagger.tags(tokens.features, tokens.line_offsets)
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero((tags != 0) & (np.append(tags[1:], 0) != INSIDE))
    text_indices = tokens.words.text_of(first_tokens)
    continuation_bytes = np.flatnonzero(tokens.data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            tokens.text_offsets[text_indices],
            tokens.words.starts[first_tokens],
            tokens.words.ends[last_tokens],
        )
    )
    return list(
        zip(
            text_indices.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )
    )


def _scan(tagger: LinearChainCRF, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        texts, hits_by_row = batch["text"], [[] for _ in range(len(batch))]
        for kind_index, (kind, (pattern, _)) in enumerate(PATTERNS.items()):
            # Prefilter with Arrow's regex engine, which rejects most texts far faster than Python's.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                matches = _matches(kind, texts[row].as_py())
                hits_by_row[row] += [
                    (match.start(), kind_index, match.end()) for match in matches
                ]
        for row, start, end in predict_spans(tagger, texts):
            hits_by_row[row].append((start, _KINDS.index(TAGGED_KIND), end))
        spans = pa.array(
            [list(_deduplicate_and_sort_spans(hits)) for hits in hits_by_row],
            pa.list_(_SPAN_TYPE),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _deduplicate_and_sort_spans(
    hits: list[tuple[int, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Yield spans sorted by start and kind, dropping tagger spans contained in a regex match."""
    max_end = 0
    for start, kind_index, end in sorted(hits):
        if _KINDS[kind_index] != TAGGED_KIND or end > max_end:
            yield _KINDS[kind_index], start, end
        max_end = max(max_end, end)


def find_secret_spans(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` as (kind, start, exclusive end).

    Offsets are in code points, and a regex span covers the full match. Spans are sorted by start,
    then by kind in ``PATTERNS`` order with ``tagged`` last. Texts are never truncated; null or empty
    texts have no spans. Duplicate rows are scanned separately, and empty input gives empty output.
    Rows with a null ``doc_id`` and extra columns are ignored.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_batches(select_valid_utf8_texts(docs), partial(_scan, tagger), schema)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a SHA-256 digest of the regex spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    docs = read_table(spark, data_dir, "documents")
    spans = col("spans")
    regex_spans = F.filter(spans, lambda span: span["kind"] != TAGGED_KIND)
    return find_secret_spans(docs, fit_secret_tagger(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
