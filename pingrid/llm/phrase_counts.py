"""Exact per-language counts of the frequent phrases (n-grams) in a corpus.

Most phrases occur only once, but that is not known until after the shuffle. Each task therefore
pre-aggregates a few megabytes of text at a time, leaving one entry per distinct phrase. Entries are
buffered until there are full packs for every reduce task, since one row per entry would double the
shuffle size. On the reduce side they are unpacked and summed by an aggregation that can spill.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from pingrid.execution import MEGABYTE, estimated_bytes, get_shuffle_partitions
from pingrid.frames import aggregate_by
from pingrid.llm.batches import slices
from pingrid.llm.tokens import mix_hash
from pingrid.llm.words import TokenizedTexts, crc32_checksums

UNKNOWN_LANGUAGE = "und"

# Characters that separate words, and characters that a phrase cannot span.
WORD_SEPARATORS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_SLICE_BYTES = 2 * MEGABYTE

# A text's phrases are several times its size, so a shuffle partition may need several tasks.
_TASKS_PER_PARTITION = 16

# Entries per pack, packs to buffer per reduce task, and the cap on buffered entries.
_ENTRIES_PER_PACK = 128
_PACKS_PER_TASK = 16
_MAX_BUFFERED_ENTRIES = 3_000_000

_PACKED_SCHEMA = "task int, lang string, phrases binary, counts array<int>"


def _count_batch_phrases(
    batch: pa.RecordBatch, max_words: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct phrase in the batch with its partial count and target reduce task."""
    words = TokenizedTexts(batch["text"], WORD_SEPARATORS, PHRASE_DELIMITERS)
    languages = batch["lang"].dictionary_encode()
    word_hashes = crc32_checksums(words.vocabulary)[words.ids]

    # Equal phrases share an id. Each n-gram's id is derived from its prefix's id and its last word.
    phrase_ids = languages.indices.to_numpy()[words.owners].astype(np.int64)
    for size in range(max_words + 1):
        starts = words.runs(max(size, 1))
        keys = phrase_ids[starts] * len(words.vocabulary)
        if size:
            keys += words.ids[starts + size - 1]
        _, phrase_ids[starts], counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        distinct_starts = np.empty(len(counts), np.int64)
        phrase_hashes = np.zeros(len(counts), np.uint64)
        distinct_starts[phrase_ids[starts]] = starts
        for offset in range(size):
            phrase_hashes = mix_hash(
                phrase_hashes + word_hashes[distinct_starts + offset]
            )
        yield pa.record_batch(
            {
                "task": ((phrase_hashes >> 16) % tasks).astype(np.int32),
                "lang": languages.take(words.owners[distinct_starts]),
                "phrase": words.phrases(distinct_starts, size).cast(pa.binary()),
                "count": counts.astype(np.int32),
            }
        )


def _pack_entries(buffer: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    entries = pa.concat_batches(buffer)
    group_keys = (
        entries["lang"].indices.to_numpy().astype(np.int64) << 32
        | entries["task"].to_numpy()
    )
    order = np.argsort(group_keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    index_in_group = np.arange(len(order)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(order))
    )
    pack_starts = np.flatnonzero(index_in_group % _ENTRIES_PER_PACK == 0)
    split_into_packs = partial(
        pa.ListArray.from_arrays, np.append(pack_starts, len(order))
    )
    return pa.record_batch(
        {
            "task": entries["task"].take(order[pack_starts]),
            "lang": entries["lang"].take(order[pack_starts]).dictionary_decode(),
            "phrases": pc.binary_join(
                split_into_packs(entries["phrase"].take(order)), b"\n"
            ),
            "counts": split_into_packs(entries["count"].take(order)),
        }
    )


def _count_and_pack(
    max_words: int, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    flush_threshold = min(
        tasks * _PACKS_PER_TASK * _ENTRIES_PER_PACK, _MAX_BUFFERED_ENTRIES
    )
    for batch in batches:
        for row_slice in slices(batch["text"], _SLICE_BYTES):
            buffer += _count_batch_phrases(batch[row_slice], max_words, tasks)
            if sum(map(len, buffer)) >= flush_threshold:
                yield _pack_entries(buffer)
                buffer.clear()
    if buffer:
        yield _pack_entries(buffer)


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Count phrases per language, keeping those that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``size`` and ``count``. A phrase is up to ``max_words``
    consecutive words, ASCII-lowercased, with no punctuation or line break between them. Overlapping
    occurrences are all counted. The empty phrase holds the language's total word count. A null
    language becomes ``und`` and a null text is treated as empty. Rows are not deduplicated, empty
    input returns an empty result, and other columns are ignored. Texts are never split, so a task
    needs about 40 bytes of memory per byte of the text it is counting.
    """
    texts = documents.select(
        coalesce(col(lang).cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        make_valid_utf8(text).alias("text"),
    )
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    target_tasks = estimated_bytes(documents) // _SLICE_BYTES
    tasks = min(
        max(target_tasks, num_partitions), _TASKS_PER_PARTITION * num_partitions
    )
    packs = texts.mapInArrow(partial(_count_and_pack, max_words, tasks), _PACKED_SCHEMA)
    unpack_expr = (
        r"inline(arrays_zip(split(string(phrases), '\n'), counts)) AS (phrase, count)"
    )
    entries = packs.repartitionById(tasks, "task").selectExpr(
        "task", "lang", unpack_expr
    )
    size_expr = "IF(phrase = '', 0, size(split(phrase, ' '))) AS size"
    return (
        aggregate_by(entries, ["task", "lang", "phrase"], {"count": "sum(count)"})
        .filter(f"count >= {min_count:d}")
        .selectExpr("lang", "phrase", size_expr, "count")
    )
