"""MinHash samples of word shingles, banded for candidates and folded into odd sketches.

An odd sketch is a bitmap in which every sample flips one bit. Samples that two texts share cancel
in the XOR of their sketches, so its population count depends only on the samples that differ. That
makes few bits very precise where the similarity is high. See Mitzenmacher, Pagh and Pham,
"Efficient Estimation for High Similarities using Odd Sketches" (2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhours.llm.arrays import lengths_to_offsets, concat_ranges, row_hashes, row_keys
from deskhours.llm.words import Words

_SHINGLE_BATCH_SIZE = 512


def _shingle_columns(
    words: Words, values: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """The values of the first, second, ... word of every shingle; 0 beyond a short text's end."""
    counts = words.shingle_counts(width)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    for shift in range(width):
        yield values.take(starts + shift, mode="clip") * (starts + shift < ends)


def _distinct_per_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    in_order = map(np.sort, np.split(values, lengths_to_offsets(counts)[1:-1]))
    return [np.concatenate([own[:1], own[1:][own[1:] != own[:-1]]]) for own in in_order]


@dataclass(frozen=True)
class Similarity:
    """What makes two texts near copies, and the sketches that find such texts.

    Texts are near copies if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of ``percent`` or more. The bands and the limit for sketches are derived so that each loses a
    pair right at the threshold with a chance of at most ``miss_rate``, and closer pairs far less.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent < 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 99")
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")
        if self._bands_needed(1) > self.samples:
            raise ValueError("too few samples for this percent and miss_rate")

    def _bands_needed(self, band_samples: int) -> int:
        agrees = max((self.percent / 100) ** band_samples, 1e-12)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-agrees))

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and of samples in each: the widest bands that the samples allow."""
        widths = range(1, self.samples + 1)
        widest = max(
            width
            for width in widths
            if width * self._bands_needed(width) <= self.samples
        )
        return self._bands_needed(widest), widest

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate below which a pair is rejected without a look at its texts.

        It comes from the exact distribution of the population count for a pair at the threshold:
        a binomial number of samples differ, and each of those flips two random bits.
        """
        ones = np.arange(self.sketch_bits + 1)
        falls = ones / self.sketch_bits
        agrees = self.percent / 100

        def flip(chances: np.ndarray) -> np.ndarray:
            return np.roll(chances * falls, -1) + np.roll(chances * (1 - falls), 1)

        chances = (ones == 0).astype(float)
        for _ in range(self.samples):
            chances = agrees * chances + (1 - agrees) * flip(flip(chances))
        most_ones = np.searchsorted(np.cumsum(chances), 1 - self.miss_rate)
        return float(self._from_ones(most_ones + 0.5))

    def _from_ones(self, ones: np.ndarray) -> np.ndarray:
        even = np.maximum(1 - 2 * ones / self.sketch_bits, 1 / self.sketch_bits)
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(even)

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The Jaccard similarity that odd sketches suggest."""
        return self._from_ones(np.bitwise_count(sketch ^ others).sum(axis=-1))

    def estimate_column(self, sketch: Column, other: Column) -> Column:
        """The same estimate for two columns of sketches."""
        counts = F.zip_with(
            sketch, other, lambda one, two: F.bit_count(one.bitwiseXOR(two))
        )
        ones = F.aggregate(counts, F.lit(0), lambda total, count: total + count)
        even = F.greatest(1 - 2 * ones / self.sketch_bits, F.lit(1 / self.sketch_bits))
        return 1 + self.sketch_bits / (4 * self.samples) * F.log(even)

    def shingle_hashes(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """A 64-bit hash of each text's distinct shingles, which is the same in every batch."""
        words = Words([text.lower() for text in texts])
        hashes = row_hashes(_shingle_columns(words, words.hashes(), self.shingle_words))
        return _distinct_per_text(hashes, words.shingle_counts(self.shingle_words))

    def sketch(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the number of distinct shingles, the key of each band, and the odd sketch."""
        sets = self.shingle_hashes(texts)
        numbers = np.arange(self.samples, dtype=np.uint64)
        multipliers = row_hashes([numbers + 1]).astype(np.uint32) | 1
        minima = np.full((len(texts), self.samples), 2**32 - 1, np.uint32)
        for lowest, shingles in zip(minima, sets):
            shingles = shingles.astype(np.uint32) | 1
            for first in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[first : first + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(lowest, permuted.min(axis=0), out=lowest)
        samples = row_hashes([numbers << 32 | minima])

        bands, width = self.banding
        band_keys = row_hashes(
            samples[:, n * bands : (n + 1) * bands] for n in range(width)
        )
        flipped = (samples % self.sketch_bits).astype(np.int64)
        flipped += np.arange(len(texts))[:, None] * self.sketch_bits
        parity = (
            np.bincount(flipped.ravel(), minlength=len(texts) * self.sketch_bits) % 2
            == 1
        )
        sketches = np.packbits(parity).view(np.uint64).reshape(len(texts), -1)
        return np.array([len(shingles) for shingles in sets]), band_keys, sketches

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Each text's distinct shingles as sorted numbers, equal only for equal shingles."""
        words = Words([text.lower() for text in texts])
        keys = row_keys(_shingle_columns(words, words.codes + 1, self.shingle_words))
        return _distinct_per_text(keys, words.shingle_counts(self.shingle_words))

    def are_near(
        self, shingles: np.ndarray, others: Sequence[np.ndarray]
    ) -> np.ndarray:
        """The exact test of one set from ``shingle_sets`` against others. None may be empty."""
        sizes = np.array([len(other) for other in others])
        together = np.concatenate(others)
        shared = (
            shingles.take(np.searchsorted(shingles, together), mode="clip") == together
        )
        common = np.add.reduceat(shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return 100 * common >= self.percent * (len(shingles) + sizes - common)
