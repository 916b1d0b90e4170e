"""Binary quantization of unit vectors, for estimating inner products with error bounds.

A code holds the sign bits of a randomly rotated vector. Its correction factor is the inner product
of the vector with the unit vector that the code represents. Dividing by that factor makes the
code's inner product with any query vector an unbiased estimate of the true one. The query vector
may be quantized to four bits per component, provided stochastic rounding is used to avoid bias.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (2024).
"""

import math

import numpy as np
import pyarrow as pa

from tillhouse.llm.vectors import inner_products

_MAX_QUANTIZATION_LEVEL = 15


class Codes:
    """Unpacked codes. A ``corrected`` row dotted with a ``rounded`` row estimates an inner product."""

    def __init__(self, records: np.ndarray):
        signs = np.unpackbits(records["signs"], axis=1).astype(np.float32) * 2 - 1
        levels = np.hstack(
            [records["levels"] >> 4, records["levels"] & _MAX_QUANTIZATION_LEVEL]
        )
        self.bits = signs.shape[1]
        self.factors = records["factor"]
        self.steps = records["step"]
        self.corrected = signs / (self.factors[:, None] * math.sqrt(self.bits))
        self.rounded = (
            levels.astype(np.float32) - _MAX_QUANTIZATION_LEVEL / 2
        ) * self.steps[:, None]

    def estimates(
        self, code_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        return inner_products(self.corrected, self.rounded, code_indices, query_indices)

    def deviations(
        self, code_indices: np.ndarray, query_steps: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Bound the standard deviation of estimates whose true value is at least ``cosine``."""
        factors = self.factors[code_indices]
        code_variance = (
            np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (self.bits - 1)
        )
        return np.sqrt(code_variance + query_steps**2 / 4) / factors


class Quantizer:
    """Packs and unpacks codes, using a random rotation padded to a multiple of 64 dimensions."""

    def __init__(self, dimension: int, rng: np.random.Generator):
        num_bits = math.ceil(dimension / 64) * 64
        self.rotation = random_rotation(num_bits, rng)[:dimension]
        self.dither = rng.random(num_bits)
        fields = [("signs", "u1", num_bits // 8), ("levels", "u1", num_bits // 2)]
        self.record = np.dtype([*fields, ("factor", "f4"), ("step", "f4")])

    def pack(self, unit_vectors: np.ndarray) -> pa.Array:
        rotated = unit_vectors @ self.rotation
        steps = np.abs(rotated).max(axis=1) * 2 / _MAX_QUANTIZATION_LEVEL
        levels = (
            rotated / steps[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + self.dither
        ).clip(0, _MAX_QUANTIZATION_LEVEL)
        high, low = np.hsplit(levels.astype(np.uint8), 2)
        records = np.empty(len(unit_vectors), self.record)
        records["signs"] = np.packbits(rotated > 0, axis=1)
        records["levels"] = high << 4 | low
        records["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        records["step"] = steps
        return pa.array(records.view(f"V{records.itemsize}").tolist(), pa.binary())

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> Codes:
        return Codes(np.frombuffer(b"".join(packed.to_pylist()), self.record))


def random_rotation(size: int, rng: np.random.Generator) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random (Haar measure)."""
    q, r = np.linalg.qr(rng.normal(size=(size, size)))
    return q * np.sign(np.diag(r))
