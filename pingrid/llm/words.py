"""Vectorized word tokenization of text batches, for exact n-gram counting."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pingrid.llm.batches import byte_view, from_byte_view


def _byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


def crc32_checksums(values: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 of each value's bytes."""
    return np.fromiter(
        map(zlib.crc32, values.to_numpy(zero_copy_only=False)), np.uint64
    )


class TokenizedTexts:
    """The ASCII-lowercased words of a batch of texts, flattened. A null text has no words.

    The ASCII characters in ``delimiters`` and ``breaks`` separate words. N-grams never cross a
    break character or the end of a text. ``ids`` index into the batch-local ``vocabulary``,
    ``owners`` holds each word's text index and ``counts`` holds each text's word count.
    """

    def __init__(self, texts: pa.Array, delimiters: bytes, breaks: bytes = b"") -> None:
        view, offsets = byte_view(texts)
        data = view.tobytes()
        is_word_byte = ~_byte_mask(data, delimiters + breaks)
        follows_word_byte = np.roll(is_word_byte, 1)
        follows_word_byte[offsets[offsets < len(data)]] = False
        is_word_start = is_word_byte & ~follows_word_byte

        word_bytes = np.frombuffer(
            data.lower().translate(None, delimiters + breaks), np.uint8
        )
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        encoded = from_byte_view(word_bytes, word_offsets).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

        word_starts = np.flatnonzero(is_word_start)
        self.counts = np.diff(np.searchsorted(word_starts, offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._pieces = self.owners + np.flatnonzero(
            _byte_mask(data, breaks)
        ).searchsorted(word_starts)

    def runs(self, n: int) -> np.ndarray:
        """Return the start positions of all n-grams (``n >= 1``) that do not cross a break."""
        end_segments = self._pieces[n - 1 :]
        return np.flatnonzero(end_segments == self._pieces[: len(end_segments)])

    def phrases(self, positions: np.ndarray, n: int) -> pa.Array:
        """Return the n-gram starting at each position as space-joined bytes."""
        words = self.vocabulary.take(
            self.ids[(positions[:, None] + np.arange(n)).ravel()]
        )
        ngrams = pa.LargeListArray.from_arrays(np.arange(len(positions) + 1) * n, words)
        return pc.binary_join(ngrams, pa.scalar(b" ", pa.large_binary()))
