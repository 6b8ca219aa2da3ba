"""Test that packing includes every token exactly once in a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pingrid.llm import packing, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df, generate_prose


def expected_pieces(tokenizer, documents, capacity=1024):
    """Yield ``doc_id``, ``piece``, ``start``, ``length`` and serialized ``ids`` for each piece.

    Documents are split from the end, so only the first piece can be shorter than ``capacity``.
    """
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def validate_and_count_tokens(packed, capacity=1024):
    """Assert that pieces are contiguous and within capacity; return token counts per sequence."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed["sequence_id", "offset", "length"])
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(loads):
        return sum(
            n * n for n in Counter(load for load in loads if 0 < load < 12).values()
        )

    loads = [0] * len(lengths)
    for length, chosen_bin in zip(
        lengths, packing.pack_sum_of_squares(np.array(lengths), 12)
    ):
        feasible_bins = [
            index for index, load in enumerate(loads) if load + length <= 12
        ]
        costs = {
            n: sum_of_squares([*loads[:n], loads[n] + length, *loads[n + 1 :]])
            for n in feasible_bins
        }
        assert costs[chosen_bin] == min(costs.values())
        loads[chosen_bin] += length


def test_packing_sorted_lengths_across_groups_is_near_optimal(spark):
    lengths = np.sort(
        np.random.default_rng(0).lognormal(6, 1, 12_000).astype(int) % 1024 + 1
    )
    pieces = spark.createDataFrame(pa.table({"length": lengths}))
    token_counts = validate_and_count_tokens(
        packing.pack_pieces(pieces, group_pieces=4_000)
    )
    assert (
        sum(token_counts) == lengths.sum()
        and len(token_counts) <= 1.01 * lengths.sum() / 1024
    )


def test_edge_case_documents_are_split_packed_and_assembled(spark, tokenizer):
    rng = random.Random(0)
    rows = [(n, generate_prose(rng, rng.randint(1, 60))) for n in range(40)]
    rows += [(50, None), (51, ""), (None, "no id"), (52, " a" * 63), (53, " a" * 64)]
    rows += [(54, "twin")] * 2
    rows += [(55, generate_prose(rng, 50_000))]
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "0 AS ids", "0 AS key", "0 AS stop"
    )
    pieces = packing.split_documents(documents, capacity=64)
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'own' AS row", "-1 AS offset"), 64
    )
    expected = [(*piece, "own") for piece in expected_pieces(tokenizer, rows, 64)]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    validate_and_count_tokens(packed, 64)
    sequences = {
        sequence_id: ids
        for sequence_id, ids, _ in collect_rows(packing.assemble_sequences(packed))
    }
    for sequence_id, offset, ids in collect_rows(
        packed["sequence_id", "offset", "ids"]
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_invalid_lengths_and_empty_input(spark):
    pieces = make_df(
        spark, pa.schema({"length": pa.int32()}), [(None,), (0,), (2_000,)]
    )
    packed = packing.pack_pieces(pieces)["length", "offset"]
    assert_same_rows(packed, [(None, None), (0, None), (2_000, 0)])
    assert (
        packing.pack_pieces(
            packing.split_documents(make_df(spark, DOCUMENTS_SCHEMA, []))
        ).collect()
        == []
    )


def test_packing_plan_query_packs_every_sample_document(spark, tokenizer, sample_dir):
    documents = collect_rows(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"]
    )
    plan = queries.packing_plan(spark, sample_dir)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(tokenizer, documents)
    ]
    assert_same_rows(plan.drop("sequence_id", "offset"), expected)
    token_counts = validate_and_count_tokens(plan)
    assert len(token_counts) <= 1.02 * sum(token_counts) / 1024 + 1
