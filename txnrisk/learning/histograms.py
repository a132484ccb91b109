"""Blocks of binned, bit-packed training rows and the histograms used for split finding."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Indices along a histogram's last axis: row count, weight sum and weighted residual sum.
ROWS, WEIGHT, RESIDUAL = range(3)
RANDOM_DRAW_RANGE = 2**32
# Assumes Spark's default Arrow batch size.
ROWS_PER_BLOCK = 200_000

# As in MLlib, bin edges come from a sample of this size. All rows are then binned and used for training.
_BIN_EDGE_SAMPLE_ROWS = 10_000
# Bitmask operations are so fast that numpy call overhead would dominate with smaller blocks.
_BATCHES_PER_BLOCK = ROWS_PER_BLOCK // 10_000
# Sized so that the rows being aggregated and one bundle's histogram fit in a core's cache.
_ROWS_PER_PASS = 16_384
_BITS_PER_BUNDLE = 12
_QUANTIZATION_STEP = 2.0**-20


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to the nearest multiple of a small power of two, so sums are exact and order-independent."""
    return np.rint(values * (1 / _QUANTIZATION_STEP)).astype(np.float32) * np.float32(
        _QUANTIZATION_STEP
    )


@dataclass(frozen=True)
class Bundles:
    """Layout for bit-packing several features into one two-byte code, so a single pass aggregates them all.

    `places` maps each feature to (bundle, bit offset, bit width). `bits` holds the number of bits used per bundle.
    """

    places: dict[int, tuple[int, int, int]]
    bits: list[int]

    @classmethod
    def of(cls, edges: Sequence[np.ndarray]) -> "Bundles":
        """Assign features to bundles using first-fit decreasing on bit width."""
        layout, bits = {}, []
        for feature in sorted(
            range(len(edges)), key=lambda feature: -len(edges[feature])
        ):
            width = len(edges[feature]).bit_length()
            bundle = next(
                (i for i, used in enumerate(bits) if used + width <= _BITS_PER_BUNDLE),
                len(bits),
            )
            if bundle == len(bits):
                bits.append(0)
            layout[feature] = bundle, bits[bundle], width
            bits[bundle] += width
        return cls(layout, bits)

    def encode(self, bins: np.ndarray) -> np.ndarray:
        """Pack bin indices of shape (features, rows) into codes of shape (bundles, rows)."""
        codes = np.zeros((len(self.bits), bins.shape[1]), np.uint16)
        for feature, (bundle, shift, _) in self.places.items():
            codes[bundle] |= bins[feature].astype(np.uint16) << shift
        return codes

    def up_to(self, codes: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
        """Return a boolean mask of the rows whose bin for `feature` is at most `split_bin`."""
        bundle, shift, width = self.places[feature]
        return codes[bundle] & ((2**width - 1) << shift) <= split_bin << shift

    def planes(self, codes: np.ndarray) -> np.ndarray:
        """Convert codes to bit planes: one row bitmask per used bit, ordered by bundle, least significant first."""
        masks = (
            bundle_codes & (1 << bit) != 0
            for bundle_codes, bits in zip(codes, self.bits)
            for bit in range(bits)
        )
        return np.array([np.packbits(mask) for mask in masks], np.uint8)

    def codes(self, planes: np.ndarray, size: int) -> np.ndarray:
        """Reconstruct the codes of `size` rows from their bit planes."""
        codes = np.zeros((len(self.bits), size), np.uint16)
        masks = iter(planes[::-1])
        for bundle_codes, bits in zip(codes[::-1], self.bits[::-1]):
            for mask in islice(masks, bits):
                bundle_codes += bundle_codes
                bundle_codes += np.unpackbits(mask, count=size)
        return codes

    def above(self, planes: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
        """Return the packed complement of `up_to`, compared bitwise at eight rows per byte. Invalid for the last bin."""
        bundle, shift, width = self.places[feature]
        offset = sum(self.bits[:bundle]) + shift
        above_mask = None
        for bit in range(width):
            if not split_bin >> bit & 1:
                above_mask = (
                    planes[offset + bit]
                    if above_mask is None
                    else above_mask | planes[offset + bit]
                )
            elif above_mask is not None:
                above_mask = above_mask & planes[offset + bit]
        return above_mask

    def by_feature(self, bundle_sums: Sequence[np.ndarray], bins: int) -> np.ndarray:
        """Marginalize each bundle's (node, code) sums into (node, feature, bin) sums."""
        remaining = list(bundle_sums)
        num_nodes = len(bundle_sums[0]) >> self.bits[0]
        sums = np.zeros((num_nodes, len(self.places), bins), remaining[0].dtype)
        for feature, (bundle, _, width) in reversed(self.places.items()):
            joint_sums = remaining[bundle].reshape(num_nodes, 2**width, -1)
            sums[:, feature, : 2**width], remaining[bundle] = joint_sums.sum(axis=2)[
                :, :bins
            ], joint_sums.sum(axis=1)
        return sums


@dataclass
class BinnedTree:
    """A heap-indexed tree rooted at node 1. Node n sends rows at or below its split bin to 2n, the rest to 2n + 1."""

    weight: float
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, list[float]] = field(default_factory=dict)

    def value(self, node: int) -> float:
        """Return the weighted mean residual of the node's rows."""
        return self.totals[node][RESIDUAL] / (self.totals[node][WEIGHT] or 1)

    def reaching(
        self, block: "Block", rows: np.ndarray, nodes: Sequence[int]
    ) -> np.ndarray:
        """Return one bitmask per node, marking which rows selected by the mask `rows` reach it."""
        masks = {1: np.packbits(rows)}
        for parent in sorted(
            {node >> shift for node in nodes for shift in range(1, node.bit_length())}
        ):
            right_mask = masks[parent] & block.bundles.above(
                block.planes, *self.splits[parent]
            )
            masks[2 * parent], masks[2 * parent + 1] = (
                masks.pop(parent) ^ right_mask,
                right_mask,
            )
        return np.array([masks[node] for node in nodes])


def _masks_to_indices(masks: np.ndarray, size: int) -> np.ndarray:
    """Given disjoint bitmasks over `size` rows, return the index of the mask containing each row, or 0 if none does."""
    indices = np.zeros(size, np.min_scalar_type(len(masks) - 1))
    for bit in reversed(range((len(masks) - 1).bit_length())):
        masks, upper = masks[: 2**bit].copy(), masks[2**bit :]
        masks[: len(upper)] |= upper
        indices += indices
        indices += np.unpackbits(np.bitwise_or.reduce(upper), count=size)
    return indices


@dataclass(frozen=True)
class Block:
    """An immutable block of training rows for one fit. `sign` is 1 for fraud and -1 otherwise.

    Rows with non-unit weights come first, and `weight` covers only those rows. Histograms use `codes` and tree
    traversal uses `planes`. Each can be derived from the other, so stored blocks omit the larger `codes`.
    """

    fit: int
    bundles: Bundles
    codes: np.ndarray | None
    sign: np.ndarray
    weight: np.ndarray
    draw: np.ndarray
    planes: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.planes is None:
            object.__setattr__(self, "planes", self.bundles.planes(self.codes))

    def with_codes(self) -> "Block":
        """Return the block with `codes` populated, rebuilding them from the bit planes if needed."""
        return (
            replace(self, codes=self.bundles.codes(self.planes, len(self.sign)))
            if self.codes is None
            else self
        )

    def margins_after(self, tree: BinnedTree, margins: np.ndarray | None) -> np.ndarray:
        """Return the margins after adding a completed tree. `margins` is None before the first tree."""
        leaves = [node for node in tree.totals if node not in tree.splits]
        size = len(self.sign)
        values = np.array(
            [tree.weight * tree.value(leaf) for leaf in leaves], np.float32
        )
        deltas = values.take(
            _masks_to_indices(tree.reaching(self, np.ones(size, bool), leaves), size),
            mode="wrap",
        )
        return deltas if margins is None else np.add(margins, deltas, out=deltas)


def _compute_residuals(
    sign: np.ndarray, weight: np.ndarray, margins: np.ndarray | None
) -> np.ndarray:
    """Compute weighted pseudo-residuals: the signed label for the first tree, then the negative log-loss gradient."""
    residual = sign.astype(float)
    if margins is not None:
        residual -= np.tanh(margins.astype(float))
        residual *= 2
    residual[: len(weight)] *= weight
    return _quantize(residual)


def _split_into_slices(size: int) -> list[slice]:
    """Split `size` rows evenly into slices of at most `_ROWS_PER_PASS` rows."""
    num_slices = -(-size // _ROWS_PER_PASS)
    return [
        slice(size * i // num_slices, size * (i + 1) // num_slices)
        for i in range(num_slices)
    ]


@dataclass(frozen=True)
class TreeLevel:
    """Builds histograms for `nodes` of a growing tree. `share` is the subsampling rate and `mixer` seeds the sample."""

    tree: BinnedTree
    nodes: list[int]
    bins: int
    share: float
    mixer: int

    def _wanted_rows(
        self, block: Block, margins: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (histogram keys, row statistics, weight - 1) for the sampled rows that reach `nodes`.

        A histogram key is a bundle code with the index of the row's node in its high bits.
        """
        sampled = block.draw * np.uint32(self.mixer) <= int(
            self.share * (RANDOM_DRAW_RANGE - 1)
        )
        if not self.tree.splits:
            # Most rows are sampled, so at the root it is cheaper to zero the rest than to filter them out.
            for rows in _split_into_slices(len(sampled)):
                weight = block.weight[rows]
                stats = sampled[rows].astype(complex)
                residual = _compute_residuals(
                    block.sign[rows], weight, None if margins is None else margins[rows]
                )
                stats.imag = residual * sampled[rows]
                yield block.codes[:, rows], stats, (weight.astype(float) - 1) * sampled[
                    rows
                ][: len(weight)]
            return
        masks = self.tree.reaching(block, sampled, self.nodes)
        row_indices = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(masks)).view(bool)
        )
        node_indices = _masks_to_indices(masks, len(sampled))
        key_dtype = np.promote_types(
            np.uint16, np.min_scalar_type(len(self.nodes) - 1 << _BITS_PER_BUNDLE)
        )
        strides = np.array([[2**bits] for bits in block.bundles.bits], key_dtype)
        for chunk in _split_into_slices(len(row_indices)):
            rows = row_indices[chunk]
            keys = block.codes.take(rows, axis=1, mode="wrap").astype(
                key_dtype, copy=False
            )
            if len(self.nodes) > 1:
                keys += strides * node_indices.take(rows).astype(key_dtype)
            weight = block.weight.take(rows[: rows.searchsorted(len(block.weight))])
            stats = np.ones(len(rows), complex)
            stats.imag = _compute_residuals(
                block.sign.take(rows),
                weight,
                None if margins is None else margins.take(rows),
            )
            yield keys, stats, weight.astype(float) - 1

    def histograms(
        self, blocks: Iterable[tuple[Block, np.ndarray | None]]
    ) -> np.ndarray:
        """Aggregate (block, margins) pairs into count, weight and residual sums by node, feature and bin.

        Each row's count and residual are packed into a complex number, so one pass per bundle accumulates both.
        """
        sums = excess_sums = None
        for block, margins in blocks:
            bundles = block.bundles
            if sums is None:
                sums = [
                    np.zeros(len(self.nodes) << bits, complex) for bits in bundles.bits
                ]
                excess_sums = [np.zeros(len(bundle_sums)) for bundle_sums in sums]
            for keys, stats, excess_weight in self._wanted_rows(
                block.with_codes(), margins
            ):
                for bundle, bundle_keys in enumerate(keys):
                    indices = bundle_keys.astype(np.intp)
                    np.add.at(sums[bundle], indices, stats)
                    if len(excess_weight):
                        np.add.at(
                            excess_sums[bundle],
                            indices[: len(excess_weight)],
                            excess_weight,
                        )
        feature_sums = bundles.by_feature(sums, self.bins)
        excess_weight = bundles.by_feature(excess_sums, self.bins)
        return np.stack(
            [feature_sums.real, feature_sums.real + excess_weight, feature_sums.imag],
            axis=-1,
        )


def _compute_feature_edges(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    steps = np.arange(bins - 1)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        (steps + 1) * cum_weights[-1] / bins,
        "right",
    )
    # A frequent value can span several quantiles, so shift duplicate edges to the following values.
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def compute_bin_edges(examples: DataFrame, bins: int) -> list[np.ndarray]:
    """Compute the upper edges of at most `bins` approximate weighted quantile bins per feature."""
    row_count, min_draw = examples.agg(F.count("*"), F.min("draw")).first()
    candidates = examples.filter(
        F.col("draw")
        <= min_draw + 2 * _BIN_EDGE_SAMPLE_ROWS * RANDOM_DRAW_RANGE // row_count
    )
    sample = (
        candidates.orderBy("draw", "features", "weight")
        .limit(_BIN_EDGE_SAMPLE_ROWS)
        .toArrow()
    )
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return [
        _compute_feature_edges(values, sample["weight"].to_numpy(), bins)
        for values in matrix.T
    ]


def build_binned_batches(examples: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Bin and pack each Arrow batch of `features`, `label`, `weight` and `draw` into one row of binary columns."""
    bundles = Bundles.of(edges)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            bins = np.array(
                [
                    bounds.searchsorted(values)
                    for bounds, values in zip(edges, matrix.T)
                ],
                np.uint8,
            )
            arrays = {
                "codes": bundles.encode(bins),
                "sign": (2 * batch["label"].to_numpy() - 1).astype(np.int8),
                "weight": _quantize(batch["weight"].to_numpy()),
                "draw": batch["draw"].to_numpy().astype(np.uint32),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    return examples.mapInArrow(
        pack_batches, "codes binary, sign binary, weight binary, draw binary"
    )


def as_blocks(bundles: Sequence[Bundles], batches: Iterable[Row]) -> Iterator[Block]:
    """Concatenate consecutive `build_binned_batches` rows with the same `fit` into blocks of a few megabytes."""
    for fit, fit_batches in groupby(batches, lambda batch: batch.fit):
        while parts := list(islice(fit_batches, _BATCHES_PER_BLOCK)):
            codes = np.hstack(
                [
                    np.frombuffer(part.codes, np.uint16).reshape(-1, len(part.sign))
                    for part in parts
                ]
            )
            sign, weight, draw = (
                np.hstack([np.frombuffer(part[name], dtype) for part in parts])
                for name, dtype in {
                    "sign": np.int8,
                    "weight": np.float32,
                    "draw": np.uint32,
                }.items()
            )
            order = np.argsort(weight == 1, kind="stable")
            planes = bundles[fit].planes(codes.take(order, axis=1))
            yield Block(
                fit,
                bundles[fit],
                None,
                sign[order],
                weight[weight != 1],
                draw[order],
                planes,
            )
