"""NumPy kernels that pack binned rows into per-zone blocks and build their histograms on executors.

This module is pickled by value, so it must not import anything from the rest of the package.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``bins`` holds one array of bin indices per feature, and ``drawn`` one row-sampling bitmask per tree.
BLOCK_SCHEMA = "zone STRING, bins BINARY, drawn BINARY, residuals BINARY"
# Sparse histogram: the count and residual sum of the sampled rows in each non-empty (feature, node, bin) cell.
HISTOGRAM_SCHEMA = "zone STRING, cells BINARY, counts BINARY, totals BINARY"


def pack_blocks(
    batches: Iterable[pa.RecordBatch], target_rows: int, n_bins: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows sorted by zone into blocks, flushing when the zone changes or a block reaches ``target_rows``."""

    def build_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        [rows] = pa.Table.from_batches(chunks).combine_chunks().to_batches()
        bins, sample_masks = (
            rows[name].flatten().to_numpy(False).reshape(len(rows), -1).T
            for name in ("bins", "drawn")
        )
        bins = bins.astype(np.min_scalar_type(n_bins))
        sample_masks = np.packbits(sample_masks, axis=1)
        return to_record_batch(
            rows["zone"][0].as_py(),
            bins=bins,
            drawn=sample_masks,
            residuals=rows["residual"].to_numpy(),
        )

    chunks = []
    for batch in batches:
        run_ends = pc.run_end_encode(batch["zone"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            if chunks and (
                chunks[0]["zone"][0] != batch["zone"][start]
                or sum(map(len, chunks)) >= target_rows
            ):
                yield build_block(chunks)
                chunks = []
            chunks.append(batch[start:end])
    if chunks:
        yield build_block(chunks)


def unpack_blocks(
    batches: Iterable[pa.RecordBatch],
    n_bins: int,
    learning_rates: Mapping[int, float],
    depth: int,
) -> Iterator[tuple]:
    """Yield each block's zone, bins, sample masks, residuals and joined splits.

    The scaled predictions of the trees in ``learning_rates``, keyed by ``tree_no``, are subtracted from the residuals.
    """
    for batch in batches:
        for zone, bins, sample_masks, residuals, splits in zip(*batch.columns):
            residuals = np.frombuffer(residuals.as_py(), np.int64)
            bins = np.frombuffer(bins.as_buffer(), np.min_scalar_type(n_bins)).reshape(
                -1, len(residuals)
            )
            sample_masks = np.frombuffer(sample_masks.as_buffer(), np.uint8).reshape(
                -1, (len(residuals) + 7) // 8
            )
            splits = (
                splits.values
                if splits.is_valid
                else pa.array([], splits.type.value_type)
            )
            split_arrays = {
                field.name: values.to_numpy(False)
                for field, values in zip(splits.type, splits.flatten())
            }
            for tree_no, rate in learning_rates.items():
                nodes, means = traverse_tree(bins, split_arrays, tree_no, depth)
                residuals = residuals - np.floor(rate * means).astype(np.int64).take(
                    nodes
                )
            yield zone.as_py(), bins, sample_masks, residuals, split_arrays


def to_record_batch(zone: str, **arrays: np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch with the zone and each array serialized as a binary column."""
    packed = {
        name: pa.array([array.tobytes()], pa.binary()) for name, array in arrays.items()
    }
    return pa.record_batch({"zone": pa.array([zone], pa.string())} | packed)


def traverse_tree(
    bins: np.ndarray, splits: dict, tree_no: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's node at ``depth`` (or its leaf, if reached earlier) and the mean residual per node."""
    tree = {
        name: values[splits["tree_no"] == tree_no] for name, values in splits.items()
    }
    children = np.arange(2 ** (depth + 1) - 1)
    is_split = tree["input"] >= 0
    means = np.zeros(len(children))
    offsets = np.zeros_like(children)
    thresholds = np.full_like(children, 2**31)
    parents = tree["node_no"][is_split]
    n_rows = bins.shape[1]
    children[parents], thresholds[parents] = 2 * parents + 1, tree["cut"][is_split]
    offsets[parents], means[tree["node_no"]] = (
        tree["input"][is_split] * n_rows,
        tree["mean"],
    )
    means[2 * parents + 1], means[2 * parents + 2] = (
        tree["left_mean"][is_split],
        tree["right_mean"][is_split],
    )
    nodes = np.zeros(n_rows, np.intp)
    row_indices = np.arange(n_rows)
    for _ in range(depth):
        nodes = children.take(nodes) + (
            bins.take(offsets.take(nodes) + row_indices) > thresholds.take(nodes)
        )
    return nodes, means


def build_histogram(
    bins: Sequence[np.ndarray],
    nodes: np.ndarray,
    sample_mask: np.ndarray,
    residuals: np.ndarray,
    shape: Sequence[int],
) -> dict[str, np.ndarray]:
    """Build the ``HISTOGRAM_SCHEMA`` arrays for a (features, nodes, bins) ``shape``, skipping rows with a negative node."""
    _, n_nodes, n_bins = shape
    # Accumulate in three layers: unsampled rows, sampled rows, and rows already at a leaf.
    layers = np.unpackbits(sample_mask, count=len(nodes)).astype(np.intp)
    offsets = np.where(nodes >= 0, layers * n_nodes + nodes, 2 * n_nodes) * n_bins
    counts, totals = np.zeros((2, len(bins), 3, n_nodes * n_bins), np.int64)
    for feature_bins, count, total in zip(bins, counts, totals):
        cells = offsets + feature_bins
        count += np.bincount(cells, minlength=count.size).reshape(count.shape)
        np.add.at(total.reshape(-1), cells, residuals)
    nonempty_cells = np.flatnonzero(counts[:, 0] + counts[:, 1]).astype(np.int32)
    sampled_counts, sampled_totals = (
        sums[:, 1].ravel()[nonempty_cells] for sums in (counts, totals)
    )
    return {
        "cells": nonempty_cells,
        "counts": sampled_counts.astype(np.int32),
        "totals": sampled_totals,
    }


def merge_histograms(
    histograms: pa.Table, shape: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a zone's block histograms into dense arrays: a non-empty mask, sampled row counts and residual sums."""
    is_nonempty, (counts, totals) = np.zeros(shape, bool), np.zeros(
        (2, *shape), np.int64
    )
    for cells, count, total in zip(
        histograms["cells"], histograms["counts"], histograms["totals"]
    ):
        cells = np.frombuffer(cells.as_py(), np.int32)
        is_nonempty.reshape(-1)[cells] = True
        counts.reshape(-1)[cells] += np.frombuffer(count.as_py(), np.int32)
        totals.reshape(-1)[cells] += np.frombuffer(total.as_py(), np.int64)
    return is_nonempty, counts, totals
