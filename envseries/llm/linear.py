"""Hashed character features of texts, and linear classifiers fitted in numpy on samples of bounded size."""

from __future__ import annotations

import functools
import sys

import numpy as np

from envseries.llm import codepoints

DIMENSIONS = 2048


@functools.cache
def _lower_table() -> np.ndarray:
    return np.fromiter((ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(sys.maxunicode + 1)),
                       dtype=np.uint32, count=sys.maxunicode + 1)


def trigram_features(texts: list[str], letters_only: bool, dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row of unit length for each text: square roots of hashed counts of three characters in a row.

    With ``letters_only`` all other characters count as one blank.
    """
    out = np.zeros((len(texts), dimensions), dtype=np.float32)
    for a, b in codepoints.chunks(texts):
        _, points, ends = codepoints.joined(texts[a:b])
        plain = _lower_table()[points]
        if letters_only:
            plain[codepoints.class_table()[points] != codepoints.LETTER] = 32
        owner = np.repeat(np.arange(b - a), np.diff(ends, prepend=-1))
        wide = plain.astype(np.uint64)
        code = (wide[:-2] * np.uint64(0x9E3779B1) + wide[1:-1] * np.uint64(0x85EBCA77) + wide[2:] * np.uint64(0xC2B2AE3D))
        told = (owner[:-2] == owner[2:]) & ((plain[:-2] != 32) | (plain[1:-1] != 32) | (plain[2:] != 32))
        slot = ((code ^ (code >> np.uint64(15))) * np.uint64(0x27D4EB2F) >> np.uint64(20)) % np.uint64(dimensions)
        counts = np.bincount(owner[:-2][told] * dimensions + slot[told].astype(np.int64), minlength=(b - a) * dimensions)
        out[a:b] = np.sqrt(counts.reshape(b - a, dimensions))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])


def _descend(x: np.ndarray, slope, penalty: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent; ``slope`` gives the loss's derivative at the margins."""
    rate = 1 / (2 * float(np.max(np.einsum("ij,ij->i", x, x))) + penalty)
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(1, steps + 1):
        new = ahead - rate * (x.T @ slope(x @ ahead) / len(x) + penalty * ahead)
        ahead = new + (step - 1) / (step + 2) * (new - weights)
        weights = new
    return weights


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """A linear support vector machine (squared hinge loss); both classes weigh the same."""
    sign = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max((~positive).mean(), 1e-9)).astype(np.float32)
    weight /= weight.max()
    return _descend(x, lambda margin: -2 * weight * sign * np.maximum(0, 1 - sign * margin), penalty, steps)


def fit_logistic(x: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-4,
                 steps: int = 150) -> np.ndarray:
    """Logistic regression on targets from 0 to 1."""
    weight = np.ones(len(x), dtype=np.float32) if weight is None else weight / weight.max()
    return _descend(x, lambda margin: (weight * (sigmoid(margin) - target)).astype(np.float32), penalty, steps)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
