"""Prefilter a large, wide table by a set of keys without shuffling it or scanning it in full.

The keys are loaded into a size-bounded Bloom filter. The table's key hashes, read from a stored
index or an initial scan, are tested against it, and the few candidates are verified exactly. This
yields the files and days that contain the keys, and the other columns are read only from those.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnull

from pingrid.execution import hint_batch_keys, release_staged, settle, stage
from pingrid.frames import aggregate_by
from pingrid.functions.text import literal
from pingrid.functions.time import (
    SECONDS_PER_DAY,
    Span,
    epoch_day,
    from_micros,
    merge_spans,
)

# Maximum Bloom filter size in 64-bit words. At this limit the filter stops growing, and more keys
# raise the false positive rate instead.
BLOOM_FILTER_WORDS = 1 << 22

# This many keys per word gives a false positive rate of about 1 in 30. Small key sets get a
# minimum-size filter, whose cost is negligible.
_KEYS_PER_WORD = 8
_MIN_FILTER_WORDS = 1 << 13

# The overhead of a broadcast row is several times the word size, so each row holds a block of words.
_BLOCK_WORDS = 32

_HASH_BYTES = 32

KEY_INDEX_SCHEMA = {"key_hash": "bigint", "file": "string", "day": "int"}

_FILE_PATH_COLUMN = "_metadata.file_path"


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _word_position_sql(hash_sql: str, key_count: int) -> tuple[str, str]:
    """Return SQL for the block and slot of a hash's word in a filter sized for ``key_count``."""
    word_count = min(
        max(key_count // _KEYS_PER_WORD, _MIN_FILTER_WORDS), BLOOM_FILTER_WORDS
    )
    word_index = f"pmod({hash_sql}, {word_count})"
    return f"({word_index} DIV {_BLOCK_WORDS})", f"int({word_index} % {_BLOCK_WORDS})"


def _bits(hash_sql: str) -> str:
    """Return SQL for the mask of the four bits a hash sets in its word. Shifts are modulo 64."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset})))"
        for offset in (34, 40, 46, 52)
    )
    return f"({' | '.join(bits)})"


def _build_bloom_filter_blocks(hashes: DataFrame, key_count: int) -> DataFrame:
    """Build a Bloom filter over ``key_hash`` as one ``_words`` array per non-empty ``_block``."""
    block, slot = _word_position_sql("key_hash", key_count)
    bit_masks = hashes.selectExpr(block, slot, _bits("key_hash")).toDF(
        "_block", "_slot", "_bits"
    )
    words = ", ".join(
        f"bit_or(IF(_slot = {n}, _bits, 0L))" for n in range(_BLOCK_WORDS)
    )
    # Repartition first, or every task would build and shuffle its own copy of every block.
    return aggregate_by(
        bit_masks.repartition("_block"), ["_block"], {"_words": f"array({words})"}
    )


def _file_path_sql(df: DataFrame) -> str:
    """Return SQL for each row's file path; a non-file source, such as a database, is one file."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return "''"
    return _FILE_PATH_COLUMN


def _on_days(time: str, days: set[int]) -> Column:
    day_bounds = (
        [from_micros(n * SECONDS_PER_DAY * 10**6) for n in (day, day + 1)]
        for day in days
    )
    spans = merge_spans(Span(*bounds) for bounds in day_bounds)
    return expr(" OR ".join(span.holds(time) for span in spans) or "false")


def file_filter_sql(files: Iterable[str], file_column: str = _FILE_PATH_COLUMN) -> str:
    """Return a SQL predicate matching rows from ``files``, so Spark can prune all other files."""
    return f"{file_column} IN ({', '.join(map(literal, files))})"


def build_key_index(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Index the rows with non-null keys using ``KEY_INDEX_SCHEMA``. Days are UTC epoch days."""
    index_exprs = (_key_hash_sql(keys), _file_path_sql(df), epoch_day(time))
    return df.dropna(subset=list(keys)).selectExpr(*index_exprs).toDF(*KEY_INDEX_SCHEMA)


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    time: str,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return all rows whose keys appear in ``keys_df``, plus a few false positives.

    No data layout is assumed. An outlier ``time`` adds only its own day to the scan, and a null one
    only its own file. If ``index`` is the stored ``build_key_index`` output for ``df``, only the
    matching files are opened.
    """
    return prune_and_prefilter(df, keys_df, keys, time, index)[1]


def prune_and_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    time: str,
    index: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows ``prefilter_by_keys`` scans after file and day pruning, and those it returns.

    Both include every row with a requested key. Each action on the second rebroadcasts the filter.
    """
    key_hash_sql = _key_hash_sql(keys)
    requested_hashes = keys_df.dropna(subset=list(keys)).selectExpr(
        f"{key_hash_sql} AS key_hash"
    )
    hashes, metrics = stage(requested_hashes.distinct(), keys="count(*)")
    key_count = metrics["keys"]
    blocks, _ = settle(_build_bloom_filter_blocks(hashes, key_count))

    def apply_bloom_filter(
        probe_df: DataFrame, hash_sql: str = key_hash_sql
    ) -> DataFrame:
        (block, slot), mask = _word_position_sql(hash_sql, key_count), _bits(hash_sql)
        join_condition = f"_block = {block} AND (_words[{slot}] & {mask}) = {mask}"
        return probe_df.join(broadcast(blocks), expr(join_condition), "left_semi")

    file_column = _file_path_sql(df)
    key_index = (
        build_key_index(df, keys, time)
        if index is None
        else index.select(*KEY_INDEX_SCHEMA)
    )
    candidates = apply_bloom_filter(key_index, "key_hash").distinct()
    matches = candidates.join(
        hint_batch_keys(hashes, key_count * _HASH_BYTES), "key_hash", "left_semi"
    )
    days_by_file = aggregate_by(
        matches, ["file"], {"days": "collect_set(day)", "timeless": "any(day IS NULL)"}
    )
    file_entries = days_by_file.collect()
    release_staged(hashes)
    if not file_entries:
        # This predicate also scans nothing. With a literal ``false``, Spark would eliminate the
        # caller's join and then spend minutes optimizing the combined expressions from both sides.
        pruned_df = df.filter(f"{file_column} = '' AND {time} IS NULL")
        return pruned_df, apply_bloom_filter(pruned_df)

    # Most row groups contain a null timestamp, so only scan for nulls in the files that need it.
    scans = []
    for has_null_time in {entry.timeless for entry in file_entries}:
        file_group = [
            entry for entry in file_entries if entry.timeless == has_null_time
        ]
        day_filter = _on_days(time, {day for entry in file_group for day in entry.days})
        file_scan = df.filter(
            file_filter_sql((entry.file for entry in file_group), file_column)
        )
        scans.append(
            file_scan.filter(day_filter | isnull(time) if has_null_time else day_filter)
        )
    pruned_df = reduce(DataFrame.union, scans)
    return pruned_df, apply_bloom_filter(pruned_df)
