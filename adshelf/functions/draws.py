"""Deterministic random sampling based on a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so its output can change when a task is retried. Hashing the key
gives each row the same sample across partitionings and recomputations.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_ALPHABET_SIZE = 36
CHARACTERS_PER_HASH = 7
GAMMA_ATTEMPTS = 12


@dataclass(frozen=True, eq=False)
class Draws:
    """A hash-based random generator with one stream per row. Use ``fork`` for each independent sample."""

    state: Column

    @classmethod
    def keyed(cls, seed: int, *key_cols: Column | str) -> "Draws":
        """Create a per-row random stream from ``seed`` and ``key_cols``."""
        return cls(F.xxhash64(F.lit(seed).cast("long"), *key_cols))

    def fork(self, label: Column | str | int) -> "Draws":
        """Derive a stream that is independent of this one and of forks with other labels."""
        return Draws(F.xxhash64(F.lit(label), self.state))

    def index(self, size: Column | int) -> Column:
        """Sample an integer uniformly from ``0 .. size - 1``."""
        return F.pmod(self.state, F.lit(size))

    def uniform(self) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.state, 12) + 0.5) / 2.0**52

    def identifier(self, length: int) -> Column:
        """Generate an ID of ``length`` characters sampled uniformly from ``0-9`` and ``A-Z``."""
        chunks = []
        for start in range(0, length, CHARACTERS_PER_HASH):
            width = min(CHARACTERS_PER_HASH, length - start)
            number = self.fork(start).index(ID_ALPHABET_SIZE**width)
            chunks.append(
                F.lpad(F.conv(number.cast("string"), 10, ID_ALPHABET_SIZE), width, "0")
            )
        return F.concat(*chunks)

    def normal(self) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.fork("radius").uniform()))
        return radius * F.cos(2 * math.pi * self.fork("angle").uniform())

    def log_gamma(self, shape: Column) -> Column:
        """Return the log of a Gamma(``shape``) sample, using Marsaglia-Tsang rejection sampling.

        Sampling Gamma(shape + 1) and scaling it down works for any positive shape; log space avoids underflow for tiny
        shapes. The acceptance rate is at least 95%, so the probability that all attempts fail is below 1e-15.
        """
        d = shape + 2 / 3

        def try_sample(attempt: Column) -> Column:
            rng = self.fork(attempt)
            x = rng.normal()
            v = F.pow(1 + x / F.sqrt(9 * d), 3)
            return F.when(
                F.log(rng.fork("accept").uniform())
                < x * x / 2 + d * (1 - v + F.log(v)),
                v,
            )

        retry_sample = F.aggregate(
            F.sequence(F.lit(2), F.lit(GAMMA_ATTEMPTS)),
            F.lit(None).cast("double"),
            lambda acc, attempt: F.coalesce(acc, try_sample(attempt)),
        )
        accepted_sample = F.coalesce(try_sample(F.lit(1)), retry_sample, F.lit(1.0))
        return F.log(d * accepted_sample) + F.log(self.fork("scale").uniform()) / shape

    def beta_log_odds(self, alpha: Column, beta: Column) -> Column:
        """Return the log odds of a Beta(``alpha``, ``beta``) sample."""
        return self.fork("alpha").log_gamma(alpha) - self.fork("beta").log_gamma(beta)
