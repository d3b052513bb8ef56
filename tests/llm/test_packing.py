"""Check Karmarkar-Karp differencing against a reference, and packing by reassembling documents."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from policylake.llm import packing
from tests.llm.support import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    frame,
    reference_token_ids,
    records,
)
from tests.support.tables import read_rows


def reference_bin_loads(sizes: list[int], num_bins: int) -> list[int]:
    partitions = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("seed", range(20))
def test_differencing_matches_reference_bin_loads(seed):
    rng = random.Random(seed)
    sizes = rng.sample(range(1, 10**9), rng.randint(1, 60))
    num_bins = rng.randint(1, 12)
    loads = np.bincount(packing.partition_by_differencing(sizes, num_bins), sizes)
    assert sorted(loads) == reference_bin_loads(sizes, num_bins)


def test_bin_count_increases_when_a_bin_would_overflow():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(packing.pack_into_bins(sizes, 16), sizes)) == [14, 16]
    assert sorted(np.bincount(packing.pack_into_bins(sizes, 15), sizes)) == [8, 11, 11]


def sequence_lengths(segments: list[dict], capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == lengths[segment["sequence_id"]]
        lengths[segment["sequence_id"]] += segment["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_packs_each_sample_token_exactly_once_with_little_padding(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    segments = records(packing.run_packing(spark, sample_dir), "start")
    by_document = defaultdict(list)
    for segment in segments:
        by_document[segment["doc_id"]].append(segment)
    for row, token_ids in zip(
        rows, reference_token_ids([row["text"] for row in rows], 1)
    ):
        doc_segments = by_document[row["doc_id"]]
        ends = list(accumulate(segment["length"] for segment in doc_segments))
        assert [*(segment["start"] for segment in doc_segments), len(token_ids)] == [
            0,
            *ends,
        ]
        for segment, end in zip(doc_segments, ends):
            assert segment["ids_crc32"] == zlib.crc32(
                np.array(token_ids[segment["start"] : end], "<u4")
            )
            assert segment["doc_tokens"] == len(token_ids)
    assert np.mean(sequence_lengths(segments, 2048)) > 0.96 * 2048


def test_packs_edge_cases_completely_and_preserves_duplicate_rows(spark):
    segments = records(
        packing.pack_documents(
            frame(spark, EDGE_CASE_DOCUMENTS), end_id=1, capacity=100
        )
    )
    expected = Counter(
        (
            row["doc_id"],
            start,
            np.array(token_ids[start : start + 100], "<u4").tobytes(),
        )
        for row, token_ids in zip(
            DOCUMENTS_WITH_IDS,
            reference_token_ids([row["text"] for row in DOCUMENTS_WITH_IDS], 1),
        )
        for start in range(0, len(token_ids), 100)
    )
    assert (
        Counter(
            (segment["doc_id"], segment["start"], segment["ids"])
            for segment in segments
        )
        == expected
    )
    sequence_lengths(segments, 100)


@pytest.mark.parametrize(("length", "padded"), [(4, 4), (5, 12), (12, 12)])
def test_pads_sequence_unless_length_is_a_power_of_two(spark, length, padded):
    text = " a" * (length - 1)
    segments = packing.pack_documents(
        frame(spark, [make_document(1, text)]), end_id=1, capacity=12
    )
    (row,) = packing.build_sequences(segments, pad_id=7, capacity=12).collect()
    assert (row.offsets, row.length) == ([0], length)
    assert list(np.frombuffer(row.ids, "<u4")) == reference_token_ids([text], 1)[0] + [
        7
    ] * (padded - length)


def test_empty_input_returns_no_rows(spark):
    assert packing.compute_segment_checksums(frame(spark, [])).isEmpty()
