"""Random number generation seeded per key, so results do not depend on how the keys are partitioned."""

from typing import NamedTuple, Self

import numpy as np

from tagloom.llm.texts import HASH_MULTIPLIER, mix64


class KeyedRandom(NamedTuple):
    """A stateless generator per key. Draws are deterministic, so derive a new stream with ``turned`` for each use."""

    keys: np.ndarray

    def turned(self, *salts: int) -> Self:
        """Derive an independent random stream for each key by mixing in ``salts``."""
        keys = self.keys.astype(np.uint64)
        for salt in salts:
            keys = mix64(keys * HASH_MULTIPLIER + np.uint64((salt + 1) % 2**64))
        return KeyedRandom(keys)

    def take(self, indices: np.ndarray) -> Self:
        return KeyedRandom(self.keys[indices])

    def uniform(self) -> np.ndarray:
        """Draw uniform samples from the open interval (0, 1)."""
        return ((self.turned(0).keys >> 12) + 0.5) / 2**52

    def normal(self) -> np.ndarray:
        return np.sqrt(-2 * np.log(self.turned(1).uniform())) * np.cos(
            2 * np.pi * self.turned(2).uniform()
        )

    def gamma(self, shapes: np.ndarray | float) -> np.ndarray:
        """Draw gamma samples (Marsaglia and Tsang 2000). Shapes below 1 are sampled at shape + 1, then scaled down."""
        shapes = np.broadcast_to(shapes, self.keys.shape)
        is_small = shapes < 1
        samples = np.empty(len(shapes))
        modes = shapes + is_small - 1 / 3
        pending = np.arange(len(shapes))
        rng = self
        while len(pending):
            rng, mode = rng.turned(3), modes[pending]
            normal = rng.normal()
            cube = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-100) ** 3
            samples[pending] = mode * cube
            is_rejected = np.log(rng.uniform()) >= normal**2 / 2 + mode * (
                1 - cube + np.log(cube)
            )
            pending = pending[is_rejected]
            rng = rng.take(is_rejected)
        samples[is_small] *= self.take(is_small).uniform() ** (1 / shapes[is_small])
        return samples
