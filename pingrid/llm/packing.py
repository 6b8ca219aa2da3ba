"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with a gap of ``g`` unused tokens. Each piece is placed
so as to minimize the sum of ``N(g) ** 2`` (Csirik et al., JACM 2006). This keeps gaps of every size
available, so later pieces tend to find an exact fit.
"""

from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from pingrid.execution import stage
from pingrid.llm.batches import unique_column_name, map_groups
from pingrid.llm.bpe import ID_BYTES, TiktokenEncoder, encode_texts, count_token_ids

SEQUENCE_LENGTH = 1_024
SEPARATOR_TOKEN_ID = 2
PIECES_PER_GROUP = 20_000


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, closing: bool = False
) -> np.ndarray:
    """Assign each length a 0-based sequence index, in input order. Ties go to the tightest fit.

    If ``closing`` is set, a new sequence is opened only when a piece fits no existing gap.
    """
    # Full and empty sequences are not counted, so both ends of ``gap_counts`` stay zero.
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    assignments, num_sequences = [], 0
    for length in lengths.tolist():
        gap = capacity
        residuals = gap_counts[length:].nonzero()[0]
        if len(residuals):
            cost_deltas = (
                2 * (gap_counts[residuals] - gap_counts[residuals + length])
                + 1
                + (residuals > 0)
            )
            best = cost_deltas.argmin()
            if closing or cost_deltas[best] <= 2 * gap_counts[capacity - length] + 1:
                gap = int(residuals[best]) + length
        if gap == capacity:
            sequence = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
        assignments.append(sequence)
    return np.array(assignments, np.int64)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length a sequence index, packing in descending order of length.

    The sum-of-squares heuristic leaves gaps for pieces that may never arrive, so partially filled
    sequences are repacked until that no longer reduces the number of sequences.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    sequences = np.empty(len(lengths), np.int64)
    sequences[longest_first] = pack_sum_of_squares(lengths[longest_first], capacity)
    while True:
        gaps = capacity - np.bincount(sequences, lengths)[sequences]
        to_repack = longest_first[gaps[longest_first] > 0]
        repacked = pack_sum_of_squares(lengths[to_repack], capacity, closing=True)
        if len(np.unique(repacked)) >= len(np.unique(sequences[to_repack])):
            return sequences
        sequences[to_repack] = repacked + sequences.max() + 1


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    """Return each row's sequence id (the id of the sequence's first row) and its offset."""
    group = group.sort_by("row")
    row_ids = group["row"].to_numpy()
    lengths = group["length"].to_numpy()
    sequences = pack_lengths(lengths, capacity)
    order = np.argsort(sequences, kind="stable")
    row_ids = row_ids[order]
    lengths = lengths[order]
    sequences = sequences[order]
    first_idx = np.searchsorted(sequences, sequences)
    offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "row": row_ids,
            "sequence_id": row_ids[first_idx],
            "offset": offsets - offsets[first_idx],
        }
    )


def split_documents(
    documents: DataFrame,
    vocabulary: Path | str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    separator: int = SEPARATOR_TOKEN_ID,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``separator`` and split the token ids into pieces.

    Returns ``key``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full. A null or
    empty text yields just the separator. Every row is treated as a document, including duplicates
    and rows with a null key. Other columns are ignored.
    """
    texts = documents.select(col(key).alias("key"), col(text).alias("text"))
    ids_with_separator = concat("ids", lit(separator.to_bytes(ID_BYTES, "little")))
    encoded = encode_texts(texts, vocabulary, encoder=TiktokenEncoder)
    tokenized = encoded.select("key", ids_with_separator.alias("ids"))
    num_tokens = count_token_ids("ids")
    ends = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, lit(capacity).cast("bigint")
    )
    pieces = tokenized.select("*", posexplode(ends).alias("piece", "stop"))
    start = greatest(pieces.stop - capacity, lit(0))
    length = pieces.stop - start
    ids = substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return pieces.select(
        pieces.key.alias(key),
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack pieces by ``length``, adding each row's ``sequence_id`` and ``offset`` in that sequence.

    Offsets are contiguous from 0. A piece of at least ``capacity`` tokens gets its own sequence and
    is not shuffled. The rest are hash-partitioned evenly, regardless of source or order, into
    groups of about ``group_pieces`` that are packed in parallel. Duplicate rows are separate
    pieces. Rows with a null or non-positive length are not assigned to a sequence. Empty input
    returns an empty result.
    """
    row_id_col = unique_column_name(pieces, "row")
    is_short = f"length > 0 AND length < {capacity}"
    with_row_id = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    with_row_id, metrics = stage(with_row_id, short=f"count_if({is_short})")

    short_pieces = with_row_id.filter(is_short)
    num_groups = max(ceil(metrics["short"] / group_pieces), 1)
    bucketed = short_pieces.selectExpr(
        f"{row_id_col} AS row",
        "bigint(length) AS length",
        f"pmod(xxhash64({row_id_col}), {num_groups}) AS pack",
    )
    schema = "row bigint, sequence_id bigint, offset bigint"
    assignments = map_groups(bucketed, ["pack"], partial(_pack_group, capacity), schema)
    packed = short_pieces.join(
        assignments.withColumnRenamed("row", row_id_col), row_id_col
    )

    has_tokens = col("length") > 0
    standalone = with_row_id.filter(f"({is_short}) IS NOT TRUE").withColumns(
        {
            "sequence_id": when(has_tokens, col(row_id_col)),
            "offset": when(has_tokens, lit(0)),
        }
    )
    return packed.drop(row_id_col).union(standalone.drop(row_id_col))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and piece ``lengths``, in offset order.

    Pieces with a null ``sequence_id`` are dropped and other columns are ignored. Empty input
    returns an empty result.
    """
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> joined || ids) AS ids",
            "parts.length AS lengths",
        )
    )
