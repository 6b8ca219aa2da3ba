"""Byte-level byte-pair encoding (BPE) and decoding of full texts.

Token ids are packed into a binary column of little-endian uint32 values, which trainers read
directly and Spark can slice, concatenate and hash. Use ``unpack_token_ids`` to get an array.
"""

import json
import os
import re
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Regex, pre_tokenizers

from pingrid.llm.batches import (
    BATCH_BYTES,
    byte_view,
    from_byte_view,
    cache_per_worker,
    make_text_udf,
)

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Maximum number of encoded words cached per Python worker, at about 100 bytes each.
WORD_CACHE_SIZE = 900_000

# Splits a text into the pre-tokens of byte-level tokenizers. Merges never cross their boundaries.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible leading bytes of a UTF-8 encoded whitespace character.
_ASCII_WHITESPACE = b"\t\n\v\f\r "
_WHITESPACE_LEAD_BYTES = _ASCII_WHITESPACE + b"\xc2\xe1\xe2\xe3"

_TOMBSTONE = -1


def resolve_vocabulary_path(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _read_tokenizer_json(path: Path | str | None) -> str:
    """Read a tokenizer file and validate that it defines a plain byte-level BPE tokenizer."""
    tokenizer_json = Path(path or resolve_vocabulary_path()).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in spec.get("added_tokens", ())
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    visible_mask = (chr(byte).isprintable() and byte != 0x20 for byte in range(256))
    return [
        chr(byte if visible else next(fallback_code_points))
        for byte, visible in enumerate(visible_mask)
    ]


def _build_id_to_bytes(spec: dict) -> dict[int, bytes]:
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    return {
        id: bytes(map(char_to_byte.get, token))
        for token, id in spec["model"]["vocab"].items()
    }


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that always straddle a pre-token boundary.

    These are the pairs in which an ASCII letter is followed by an ASCII non-letter.
    """
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    return np.outer(is_letter, ~is_letter & (np.arange(256) < 0x80)).ravel()


def _build_piece_start_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that start a pre-token: the last space before a word."""
    is_space, is_space_lead = (
        np.isin(np.arange(256), list(byte_set))
        for byte_set in (_ASCII_WHITESPACE, _WHITESPACE_LEAD_BYTES)
    )
    return np.outer(is_space, ~is_space_lead).ravel()


class Encoder:
    """Batch BPE encoder that encodes each distinct word once and caches the result."""

    def __init__(
        self, tokenizer_json: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self._byte_ids = [vocab[char] for char in _bytes_to_unicode()]
        # The last dict stays empty so that lookups for _TOMBSTONE (index -1) find no merge.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        self._merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])

        self._special = {
            t["content"].encode(): t["id"] for t in spec.get("added_tokens", ())
        }
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._special_text = re.compile(b"(%s)" % (b"|".join(longest_first) or b"(?!)"))
        # Which characters are letters depends on the Unicode version, so pre-tokenize with the
        # tokenizers library's own regex engine.
        self._pieces = pre_tokenizers.Split(
            Regex(PRETOKENIZER_PATTERN), "isolated"
        ).pre_tokenize_str
        self._is_boundary = _build_boundary_table()
        self._is_opening = _build_piece_start_table()
        self._limit = remembered_words
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def merge(self, piece: bytes) -> list[int]:
        """Encode one pre-token by repeatedly applying the lowest-ranked merge, leftmost first.

        Symbols form a doubly linked list, and candidate pairs are kept in a min-heap. A merge
        invalidates the entries of its neighbours, which are skipped when popped (lazy deletion),
        so the running time is O(n log n).
        """
        ranks, merged_ids = self._ranks, self._merged
        symbols = [_TOMBSTONE, *map(self._byte_ids.__getitem__, piece), _TOMBSTONE]
        size = len(symbols)
        prev_links = list(range(-1, size - 1))
        next_links = list(range(1, size + 1))
        heap = [
            rank * size + left
            for left in range(1, size - 2)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbols[left] = symbol = merged_ids[rank]
            symbols[right] = _TOMBSTONE
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := ranks[symbols[prev_index]].get(symbol)) is not None:
                heappush(heap, rank * size + prev_index)
            if (rank := ranks[symbol].get(symbols[next_index])) is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = byte_view(texts)
        word_offsets = self._cuts(data, offsets)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, from_byte_view(data, word_offsets)]
        ).dictionary_encode()
        words = dict_array.dictionary
        word_indices = dict_array.indices[num_cached:]
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words[num_cached:])]
        )
        ids, id_offsets = byte_view(word_ids.take(word_indices))
        self._remember(words, word_ids, word_indices.to_numpy())
        return from_byte_view(
            ids, id_offsets[np.searchsorted(word_offsets, offsets)]
        ).cast(pa.binary())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that split the texts into words that can be encoded independently."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = self._is_boundary[byte_pairs]
        split_mask[:-2] |= self._is_opening[byte_pairs]
        for special_match in self._special_text.finditer(data.data):
            split_mask[max(special_match.start() - 1, 0) : special_match.end()] = False
        # Ignore splits derived from pairing a text's last byte with the next text's first byte.
        split_mask[offsets - 1] = False
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += (
                self.merge(word)
                if word.removeprefix(b" ").isalpha()
                else self._mixed(word)
            )
            offsets.append(len(ids))
        return from_byte_view(np.array(ids, "<u4"), ID_BYTES * np.array(offsets))

    def _mixed(self, word: bytes) -> list[int]:
        """Encode a word that may contain multiple pre-tokens and special tokens."""
        ids = []
        for part in self._special_text.split(word):
            if part in self._special:
                ids.append(self._special[part])
                continue
            text = part.decode(errors="replace")
            if text.removeprefix(" ").isalpha():
                ids += self.merge(part)
            else:
                for piece, _ in self._pieces(text):
                    ids += self.merge(piece.encode())
        return ids

    def _remember(
        self, words: pa.Array, word_ids: pa.Array, word_indices: np.ndarray
    ) -> None:
        """Update the cache. On overflow, first evict the newest words not repeated in the batch."""
        if len(words) > self._limit:
            is_repeated = np.bincount(word_indices, minlength=len(words)) > 1
            keep_indices = np.argsort(~is_repeated, kind="stable")[
                : self._limit * 3 // 4
            ]
            words = words.take(keep_indices)
            word_ids = word_ids.take(keep_indices)
        self._words, self._word_ids = words, word_ids


class TiktokenEncoder(Encoder):
    """A faster encoder that produces the same ids by delegating short pre-tokens to tiktoken.

    tiktoken ranks merges by token id, so it is only used for vocabularies numbered in merge order.
    """

    def __init__(
        self, tokenizer_json: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        super().__init__(tokenizer_json, remembered_words)
        ranks = {
            token: id
            for id, token in _build_id_to_bytes(json.loads(tokenizer_json)).items()
        }
        encoding = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._compiled = encoding.encode_ordinary
        self._longest = 200 if self._merged == sorted(self._merged) else 0

    def merge(self, piece: bytes) -> list[int]:
        """Encode one pre-token. tiktoken's merge loop is quadratic, so long ones use the heap."""
        if len(piece) > self._longest:
            return super().merge(piece)
        return self._compiled(piece.decode())


class Decoder:
    """Batch decoder that concatenates the vocabulary bytes of each token id."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        special_tokens = {
            token["id"]: token["content"].encode()
            for token in spec.get("added_tokens", ())
        }
        id_to_bytes = _build_id_to_bytes(spec) | special_tokens
        token_bytes = [id_to_bytes.get(id, b"") for id in range(max(id_to_bytes) + 2)]
        self._strings = pa.array(token_bytes, pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        data, offsets = byte_view(packed_ids)
        ids = np.minimum(np.frombuffer(data, "<u4"), len(self._strings) - 1)
        text_bytes, token_offsets = byte_view(self._strings.take(ids))
        texts = from_byte_view(text_bytes, token_offsets[offsets // ID_BYTES]).to_numpy(
            zero_copy_only=False
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_texts(
    documents: DataFrame,
    vocabulary: Path | str | None = None,
    text: str = "text",
    encoder: type[Encoder] = Encoder,
) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of each text, without a shuffle.

    ``vocabulary`` is the path of a ``tokenizer.json`` file. Null and empty texts produce no ids,
    and texts are never truncated. Special tokens are never inserted, but any that appear literally
    in a text are encoded as their ids. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output.
    """
    spark = documents.sparkSession
    get_encoder = cache_per_worker(spark, encoder, _read_tokenizer_json(vocabulary))
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), "binary", BATCH_BYTES * 2
    )
    return documents.withColumn("ids", encode_udf(text))


def decode_ids(
    df: DataFrame, vocabulary: Path | str | None = None, ids: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's packed ids, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and a truncated character becomes
    U+FFFD.
    """
    spark = df.sparkSession
    get_decoder = cache_per_worker(spark, Decoder, _read_tokenizer_json(vocabulary))
    decode_udf = make_text_udf(
        lambda packed_ids: get_decoder().decode(packed_ids), "string"
    )
    return df.withColumn("decoded", decode_udf(ids))


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack token ids into an integer array. Null becomes an empty array."""

    def unpack(packed_ids: pa.Array) -> pa.Array:
        data, offsets = byte_view(packed_ids)
        return pa.ListArray.from_arrays(offsets // ID_BYTES, np.frombuffer(data, "<i4"))

    return arrow_udf(unpack, "array<int>")(ids)
