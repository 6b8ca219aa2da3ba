"""Binary quantization of randomly rotated vectors, with unbiased inner product estimates.

Implements RaBitQ (Gao and Long, SIGMOD 2024). A unit vector is randomly rotated and quantized to
its sign bits plus one correction factor, the ``alignment`` of the signs with the vector. The inner
product of the signs with a query vector, divided by that factor, is an unbiased estimate of the
cosine similarity. The query vector is quantized to four bits per dimension with stochastic
rounding, which keeps the estimate unbiased.
"""

from dataclasses import dataclass

import numpy as np

_MAX_QUANTIZATION_LEVEL = 15


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample a uniformly random isometry for row vectors, padded to a multiple of 64 dimensions."""
    padded_dim = -(-dimensions // 64) * 64
    gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
        (padded_dim, dimensions)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def _record_dtype(dim: int) -> np.dtype:
    factors = [(name, "<f4") for name in ("alignment", "floor", "step")]
    return np.dtype([*factors, ("signs", "u1", dim // 8), ("levels", "u1", dim // 2)])


@dataclass(frozen=True)
class BinaryCodes:
    """Quantized vectors, each stored as sign bits, alignment, and 4-bit levels with floor and step."""

    records: np.ndarray

    @classmethod
    def encode(cls, rotated: np.ndarray, seed: int) -> "BinaryCodes":
        """Quantize rotated unit vectors. Each vector is encoded independently of the others."""
        num_vectors, dim = rotated.shape
        floor = rotated.min(axis=1, keepdims=True)
        step = (
            np.maximum(rotated.max(axis=1, keepdims=True) - floor, 1e-9)
            / _MAX_QUANTIZATION_LEVEL
        )
        dither = np.random.default_rng(seed).random(dim)
        levels = np.minimum(
            (rotated - floor) / step + dither, _MAX_QUANTIZATION_LEVEL
        ).astype(np.uint8)
        records = np.empty(num_vectors, _record_dtype(dim))
        records["alignment"] = np.abs(rotated).sum(axis=1) / np.sqrt(dim)
        records["floor"], records["step"] = floor[:, 0], step[:, 0]
        records["signs"] = np.packbits(rotated > 0, axis=1)
        records["levels"] = levels[:, : dim // 2] << 4 | levels[:, dim // 2 :]
        return cls(records)

    @classmethod
    def from_bytes(cls, rows: np.ndarray) -> "BinaryCodes":
        """Deserialize codes from rows of 12 bytes for the factors, then 5 bits per dimension."""
        dim = (rows.shape[1] - 12) * 8 // 5
        return cls(np.frombuffer(rows.tobytes(), _record_dtype(dim)))

    def to_bytes(self) -> np.ndarray:
        """Serialize each code to one row of bytes."""
        return self.records.view(np.uint8).reshape(len(self.records), -1)

    def __getitem__(self, rows: np.ndarray | slice) -> "BinaryCodes":
        return BinaryCodes(self.records[rows])

    def estimate(self, queries: "BinaryCodes") -> np.ndarray:
        """Estimate the cosine similarities between these codes (rows) and ``queries`` (columns)."""
        signs = np.unpackbits(self.records["signs"], axis=1).astype(np.float32) * 2 - 1
        signs /= self.records["alignment"][:, None] * signs.shape[1] ** 0.5
        packed = queries.records["levels"]
        levels = np.concatenate([packed >> 4, packed & _MAX_QUANTIZATION_LEVEL], axis=1)
        return signs @ (queries.records["floor"] + queries.records["step"] * levels.T)

    def deviation(self, queries: "BinaryCodes", cosine: float) -> np.ndarray:
        """Return an upper bound on the standard deviation of ``estimate`` at a true ``cosine``.

        The bound combines rotation error and rounding error. The probability of a one-sided error
        above ``z`` standard deviations decays as ``exp(-z * z / 2)``.
        """
        alignment = self.records["alignment"][:, None]
        dim = 8 * self.records["signs"].shape[1]
        rotation_variance = np.maximum(1 - alignment**2, 0) * (
            (1 - cosine**2) / (dim - 1)
        )
        return np.sqrt(rotation_variance + queries.records["step"] ** 2 / 4) / alignment
