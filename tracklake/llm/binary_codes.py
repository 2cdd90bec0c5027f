"""Binary codes of vectors by iterative quantisation, and the tables to look them up in.

Vectors are centred, projected on their principal directions and turned by a
rotation that brings them close to the corners of a cube; the signs are the
code.  The rotation is learned from a bounded sample.  Codes are cut into
tables of a few bits, and two vectors meet if they agree in all bits of a table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits that one rotation gives at most; further tables come from further rotations.
ROTATION_BITS = 64
STEPS = 30


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row with length one, in double precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # no overflow in the squares
    return wide / np.sqrt(np.einsum("ij,ij->i", wide, wide))[:, None]


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A projection whose signs are balanced bits that keep near vectors together."""
    bits = min(ROTATION_BITS, centred.shape[1])
    directions = np.linalg.svd(centred.T @ centred)[0][:, :bits]
    projected = centred @ directions
    rotation = np.linalg.qr(rng.standard_normal((bits, bits)))[0]
    for _ in range(STEPS):
        corners = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ corners)
        rotation = left @ right
    return directions @ rotation


@dataclass
class Tables:
    """Hash tables over binary codes: *count* of them, with *bits* each."""

    mean: np.ndarray
    projection: np.ndarray
    bits: int
    count: int

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        if not self.bits:
            return np.zeros((len(units), 1), dtype=np.int64)
        signs = ((units - self.mean) @ self.projection >= 0).reshape(len(units), self.count, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def fit_tables(sample: np.ndarray, bits: int, cosine: float, recall: float, seed: int = 7) -> Tables:
    """As many tables of *bits* bits as bring together the share *recall* of pairs at *cosine*.

    *sample* holds unit vectors.  The share is measured on partners made at
    exactly that cosine; closer pairs meet more often.
    """
    mean, rng = sample.mean(axis=0), np.random.default_rng(seed)
    if not bits:
        return Tables(mean, np.zeros((sample.shape[1], 0)), 0, 1)
    noise = rng.standard_normal(sample.shape)
    noise = unit(noise - np.einsum("ij,ij->i", noise, sample)[:, None] * sample)
    partners = cosine * sample + np.sqrt(1 - cosine * cosine) * noise
    projections, met = [], np.zeros(len(sample), dtype=bool)
    while met.mean() < recall:
        rotation = learn_rotation(sample - mean, rng)
        for at in range(0, rotation.shape[1] - bits + 1, bits):
            part = rotation[:, at:at + bits]
            met |= (((sample - mean) @ part >= 0) == ((partners - mean) @ part >= 0)).all(axis=1)
            projections.append(part)
            if met.mean() >= recall:
                break
    return Tables(mean, np.hstack(projections), bits, len(projections))


@dataclass
class Balls:
    """Dense groups: centres with radii (as angles) that are at most half the angle of a link."""

    centres: np.ndarray
    radii: np.ndarray

    def angles(self, units: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(units @ self.centres.T, -1, 1))

    def only(self, keep: np.ndarray) -> Balls:
        return Balls(self.centres[keep], self.radii[keep])


def find_balls(sample: np.ndarray, link: float, least: int) -> Balls:
    """Groups of at least *least* vectors of the sample around a centre, the largest first.

    *link* is the greatest angle of a link; any two vectors of a ball are linked.
    """
    near = np.empty((len(sample), len(sample)), dtype=bool)
    for lo in range(0, len(sample), 1024):
        near[lo:lo + 1024] = sample[lo:lo + 1024] @ sample.T >= np.cos(link / 2)
    degree, free, centres, radii = near.sum(axis=1), np.ones(len(sample), dtype=bool), [], []
    while len(sample) and degree.max() >= least:
        members = near[degree.argmax()] & free
        centre = unit(sample[members].mean(axis=0, keepdims=True))[0]
        angle = np.arccos(np.clip(sample @ centre, -1, 1))
        radius = min(link / 2, 1.2 * np.max(angle[members & (angle <= link / 2)], initial=0.0))
        taken = free & (members | (angle <= radius))
        centres.append(centre)
        radii.append(radius)
        free &= ~taken
        degree -= near[:, taken].sum(axis=1)
        degree[taken] = 0
    return Balls(np.array(centres).reshape(-1, sample.shape[1]), np.array(radii))
