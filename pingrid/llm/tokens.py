"""Vectorized tokenization of text batches, used by the classifiers for feature hashing."""

import unicodedata

import numpy as np
import pyarrow as pa

SPACE, SYMBOL, DIGIT, LOWER, UPPER = range(5)

# An odd base for the polynomial hash, and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values; each ``salt`` gives independent hashes."""
    hashes = values.astype(np.uint64) + np.uint64(_HASH_BASE * (salt + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return hashes


def bucket(values: np.ndarray, salt: int, num_bits: int) -> np.ndarray:
    """Hash each value to an index into a weight table of size ``2 ** num_bits``."""
    return (mix_hash(values, salt) >> (64 - num_bits)).view(np.int64)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    return DIGIT if category[0] == "N" else SPACE if character.isspace() else SYMBOL


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class Tokens:
    """The tokens of a batch of texts, stored as flat arrays.

    A token is a run of alphanumeric characters or a run of other non-whitespace characters.
    ``starts`` and ``ends`` are character offsets into ``joined``, the concatenated texts. Each text
    starts at its ``origins`` offset and has ``counts`` consecutive tokens. Null texts have none.
    """

    def __init__(self, texts: pa.Array) -> None:
        raw_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        strings = [text.decode(errors="replace") + "\n" for text in raw_texts]
        self.joined = "".join(strings)
        self.origins = np.cumsum([0, *map(len, strings)])

        code_points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        char_counts = np.bincount(code_points, minlength=1)
        class_table = np.zeros(len(char_counts), np.int8)
        lowercase_table = np.zeros(len(char_counts), np.uint64)
        for code in np.flatnonzero(char_counts).tolist():
            class_table[code], lowercase_table[code] = (
                _classify_char(chr(code)),
                ord(chr(code).lower()[0]) + 1,
            )
        self.kinds = class_table[code_points]

        token_classes = np.minimum(self.kinds, DIGIT)
        boundaries = np.flatnonzero(np.diff(token_classes, prepend=np.int8(SPACE)) != 0)
        is_token = token_classes[boundaries[:-1]] != SPACE
        self.starts = boundaries[:-1][is_token]
        self.ends = boundaries[1:][is_token]
        self.counts = np.diff(np.searchsorted(self.starts, self.origins))
        self.owners = np.repeat(np.arange(len(strings)), self.counts)
        self.is_first = np.diff(self.owners, prepend=-1) != 0

        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            lowercase_table[code_points] * _powers(_HASH_BASE, len(code_points)),
            out=self._sums[1:],
        )
        self._unshift = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))[
            self.starts
        ]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each lowercased token, optionally truncated to ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return (self._sums[ends] - self._sums[self.starts]) * self._unshift

    def pair_hashes(self) -> np.ndarray:
        """Hash the bigram formed by each token and the previous one."""
        token_hashes = self.hashes()
        return token_hashes + mix_hash(self.previous(token_hashes))

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token, or zero at the start of a text."""
        return np.roll(values, 1) * ~self.is_first

    def following(self, values: np.ndarray) -> np.ndarray:
        """Return the next token's value for each token, or zero at the end of a text."""
        return np.roll(values * ~self.is_first, -1)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(float)
