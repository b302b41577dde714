"""Cluster near-duplicate embeddings, using binary quantization error bounds to select candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.llm import tiles
from stockwright.llm.batches import with_arrow_columns, to_list_array
from stockwright.llm.binary_codes import (
    Quantizer,
    nearest_cells,
    estimate_num_probes,
    normalize_vectors,
)
from stockwright.llm.components import (
    label_components,
    local_connected_components,
    with_roots,
)
from stockwright.llm.learning import bounded_sample
from stockwright.llm.spreading import (
    MIN_SAMPLE_SIZE,
    IsotropyTransform,
    fit_isotropy_transform,
)
from stockwright.operators.relational import filter_by_keys, skew_join

# Per vector, cell assignment costs O(cells) and searching the cells costs O(rows / cells).
_CELLS_PER_SQRT_ROWS = 16
# Tolerance for rounding error in the single-precision estimates.
_ROUNDING_TOLERANCE = 1e-4
_MAX_BATCH_ELEMENTS = 1 << 20
_ENCODED_SCHEMA = "entry binary, cells array<int>"
_TILE_ASSIGNMENT_KEYS = ["group", "left_block", "right_block", "block", "id"]


def find_similar_vectors(
    embeddings_df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    standard_errors: float = 6.0,
    block_size: int = 1024,
    seed: int = 0,
    max_sample: int = 2000,
    min_recall: float = 0.97,
) -> DataFrame:
    """Return each vector's integer key, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if they have the same dimension, the same value in the ``within`` column
    (if given), and a double-precision cosine similarity of at least ``threshold``. ``n_links``
    counts direct links. ``component_id`` is the smallest key in the connected component, and the
    vector with that key is kept.

    1. Identical vectors are deduplicated to one binary code, stored with its correction factors.
    2. Each code is assigned to enough cells that only about ``miss_rate`` of the pairs exactly at
       the threshold share no cell. The number of cells grows with the square root of the row count.
       If a sample of at most ``max_sample`` vectors is anisotropic, its dominant axes are removed
       before cell assignment, and enough cells are probed to find about ``min_recall`` of those pairs.
    3. Within a cell, each cosine is estimated from the codes alone. A pair is a candidate if its
       estimate is at most ``standard_errors`` standard errors below the threshold, and is considered
       only in the first cell it shares.
    4. The candidates' full vectors are fetched and their cosines computed exactly.

    A task holds two blocks of about ``block_size`` vectors from one cell, and returns link counts
    and a spanning forest rather than pairs. The result does not depend on the block size.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or
    has a null in ``within``. A row with a null key has no links and no component, and is kept.
    Duplicate rows are all returned and are linked to each other. Distinct vectors should not share
    a key; if they do, their links are combined. Other columns are ignored, and empty input returns
    no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    rows = embeddings_df.select(
        F.col(key_col).cast("long").alias("key"),
        F.col(vector_col).alias("vector"),
        (F.col(within) if within else F.lit("")).cast("string").alias("label"),
    ).withColumn("digest", _vector_digest())
    num_cells = _CELLS_PER_SQRT_ROWS * (math.isqrt(embeddings_df.count()) + 1)
    transforms = {}
    num_probes = estimate_num_probes(num_cells, threshold, miss_rate)
    for unit_vectors in _sample_unit_vectors(rows, max_sample):
        if transform := fit_isotropy_transform(unit_vectors, threshold):
            transforms[unit_vectors.shape[1]], adjusted_threshold = (
                transform,
                transform.cosine_after(threshold),
            )
            num_probes = max(
                num_probes,
                estimate_num_probes(num_cells, adjusted_threshold, 1 - min_recall),
            )
    search = _SimilaritySearch(
        threshold, standard_errors, num_cells, num_probes, seed, transforms
    )

    codes_df = materialize(_encode_distinct_vectors(rows, search))
    candidates_df = materialize(
        _find_candidate_assignments(codes_df, search, block_size)
    )
    candidate_vectors_df = _join_vectors(candidates_df, codes_df, rows)
    links_df = materialize(
        tiles.map_tiles(
            candidate_vectors_df, search.link, "id long, links long, root long"
        )
    )

    link_counts_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    components_df = label_components(links_df.selectExpr("id AS a", "root AS b"))
    vector_counts_df = codes_df.selectExpr("key AS id", "digest", "copies").join(
        link_counts_df, "id", "left"
    )
    results_df = with_roots(vector_counts_df, components_df).selectExpr(
        "digest", "coalesce(links, 0) + copies - 1 AS links", "root"
    )
    component_id = F.coalesce("root", "key")
    return skew_join(rows.select("key", "digest"), results_df, "digest", "left").select(
        F.col("key").alias(key_col),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key")).alias("kept"),
    )


def _sample_unit_vectors(rows: DataFrame, sample_size: int) -> Iterator[np.ndarray]:
    """Sample valid vectors and yield a normalized matrix for each dimension with enough samples."""
    sample_df = bounded_sample(
        rows.drop("digest"), sample_size, "key", "label", "vector"
    )
    vectors = sample_df.filter(_vector_digest().isNotNull()).toArrow()["vector"]
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.flatnonzero(np.bincount(lengths) >= MIN_SAMPLE_SIZE):
        yield _to_unit_matrix(vectors.filter(lengths == length).combine_chunks())


def _encode_distinct_vectors(rows: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Return each distinct vector's code, cells, smallest ``key`` and a unique ``id``."""
    valid_df = rows.filter("digest IS NOT NULL").withColumn(
        "dimensions", F.size("vector")
    )
    encoded_df = with_arrow_columns(
        valid_df, [F.col("vector")], search.encode, _ENCODED_SCHEMA, _MAX_BATCH_ELEMENTS
    )
    deduplicated_df = encoded_df.groupBy("digest").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        *(
            F.first(name).alias(name)
            for name in ("label", "dimensions", "entry", "cells")
        ),
    )
    return deduplicated_df.withColumn("id", F.monotonically_increasing_id())


def _find_candidate_assignments(
    codes_df: DataFrame, search: _SimilaritySearch, block_size: int
) -> DataFrame:
    """Return each ``id`` with the tiles in which it belongs to a candidate pair."""
    probes_df = codes_df.select(
        "*", F.explode("cells").alias("cell"), F.lit(1).alias("load")
    )
    group = F.struct("label", "dimensions", "cell").alias("group")
    members_df = probes_df.select(group, "id", "load", "entry")
    sized_df = tiles.with_block_counts(members_df, block_size, keep_loners=True)
    num_blocks = F.col("blocks")
    tiled_df = tiles.assign_cross_tiles(
        sized_df, tiles.assign_block(num_blocks), partners=num_blocks
    )
    schema = tiled_df.select(_TILE_ASSIGNMENT_KEYS).schema.toNullable().toDDL()
    return tiles.map_tiles(
        tiled_df.select(*_TILE_ASSIGNMENT_KEYS, "entry"), search.screen, schema
    )


def _join_vectors(
    assignments_df: DataFrame, codes_df: DataFrame, rows: DataFrame
) -> DataFrame:
    """Join codes and vectors to the tile assignments. Only candidate vectors are sent to tiles."""
    ids_df = assignments_df.select("id").distinct()
    candidate_codes_df = materialize(
        codes_df.join(ids_df, "id").select("id", "digest", "key", "copies", "entry")
    )
    vectors_df = filter_by_keys(rows, candidate_codes_df.select("key")).select(
        "digest", "vector"
    )
    return skew_join(
        assignments_df,
        candidate_codes_df.join(vectors_df.dropDuplicates(["digest"]), "digest"),
        "id",
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row cannot be linked."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    has_key_and_label = F.col("key").isNotNull() & F.col("label").isNotNull()
    hashes = (
        F.xxhash64(F.lit(salt), "label", "vector").alias(salt)
        for salt in ("high", "low")
    )
    return F.when(has_key_and_label & is_finite & is_nonzero, F.struct(*hashes))


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search logic. Every task derives the same random rotations from the seed."""

    threshold: float
    standard_errors: float
    cells: int
    probes: int
    seed: int
    # Isotropy transforms applied before cell assignment, keyed by vector dimension.
    spreaders: dict[int, IsotropyTransform]
    quantizers: dict[int, Quantizer] = field(default_factory=dict)

    def encode(self, vectors: pa.ListArray) -> tuple:
        """Return each vector's entry, packed as bytes for cheap shuffling, and its cells."""
        lengths = vectors.value_lengths().to_numpy()
        packed_entries = np.empty(len(vectors), object)
        cells = np.empty((len(vectors), self.probes), np.int32)
        for length in np.unique(lengths).tolist():
            row_idx = np.flatnonzero(lengths == length)
            unit_vectors = _to_unit_matrix(vectors.take(row_idx))
            transformed = (
                self.spreaders[length](unit_vectors)
                if length in self.spreaders
                else unit_vectors
            )
            cells[row_idx] = nearest_cells(
                transformed, self.cells, self.probes, self.seed
            )
            entries = np.empty(len(row_idx), self._entry_type(length))
            entries["code"], entries["cells"] = (
                self._quantizer(length).encode(unit_vectors),
                cells[row_idx],
            )
            packed_entries[row_idx] = np.fromiter(
                (entry.tobytes() for entry in entries), object
            )
        return packed_entries, to_list_array(
            cells.ravel(), np.full(len(vectors), self.probes)
        )

    def screen(self, batch: tiles.TileBatch) -> pa.RecordBatch:
        """Return the tile assignment of each row that belongs to a candidate pair in its tile."""
        has_candidate = np.zeros(len(batch.rows), bool)
        for left_slice, right_slice, is_candidate in self._doubts(batch):
            has_candidate[left_slice] |= is_candidate.any(axis=1)
            has_candidate[right_slice] |= is_candidate.any(axis=0)
        return batch.rows.select(_TILE_ASSIGNMENT_KEYS).filter(has_candidate)

    def link(self, batch: tiles.TileBatch) -> pa.RecordBatch:
        """Return each linked row's key, with its link count and component root within the tile."""
        keys = batch.column("key")
        copies = batch.column("copies")
        vectors = batch.rows["vector"]
        link_counts = np.zeros(len(keys), np.int64)
        roots = keys.copy()
        for left_slice, right_slice, is_candidate in self._doubts(batch):
            tile = slice(left_slice.start, right_slice.stop)
            unit_matrices = _to_unit_matrix(vectors[left_slice]), _to_unit_matrix(
                vectors[right_slice]
            )
            left_idx, right_idx = self._confirm(is_candidate, *unit_matrices)
            right_idx += right_slice.start - tile.start
            np.add.at(link_counts[tile], left_idx, copies[tile][right_idx])
            np.add.at(link_counts[tile], right_idx, copies[tile][left_idx])
            roots[tile] = keys[tile][
                local_connected_components(tile.stop - tile.start, left_idx, right_idx)
            ]
        return pa.record_batch(
            {"id": keys, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)

    def _entry_type(self, dimensions: int) -> np.dtype:
        cells_field = "cells", np.min_scalar_type(self.cells), (self.probes,)
        return np.dtype([("code", self._quantizer(dimensions).code_type), cells_field])

    def _doubts(
        self, batch: tiles.TileBatch
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the left and right row slices and the pair mask of each tile with candidates."""
        packed_entries = batch.rows["entry"].to_pylist()
        groups = batch.rows["group"].take(batch.bounds[:-1])
        tile_metadata = (
            groups.to_pylist(),
            batch.side_sizes("left"),
            batch.side_sizes("right"),
        )
        for (start, end), group, num_left, num_right in zip(
            pairwise(batch.bounds), *tile_metadata
        ):
            if end - start < 2 or not (num_left and num_right):
                continue
            dimensions = group["dimensions"]
            entries = np.frombuffer(
                b"".join(packed_entries[start:end]), self._entry_type(dimensions)
            )
            left_entries = entries[:num_left]
            right_entries = entries[-num_right:]
            may_match = self._may_reach(
                left_entries["code"], right_entries["code"], dimensions
            )
            # When a block is compared with itself, keep the upper triangle to count each pair once.
            is_candidate = np.triu(may_match, 1 + num_right - len(entries))
            if is_candidate.any():
                is_candidate &= ~_shares_earlier_cell(
                    left_entries["cells"], right_entries["cells"], group["cell"]
                )
                yield slice(start, start + num_left), slice(
                    end - num_right, end
                ), is_candidate

    def _may_reach(
        self, left_codes: np.ndarray, right_codes: np.ndarray, dimensions: int
    ) -> np.ndarray:
        """Return whether the upper confidence bound of each pair's cosine meets the threshold."""
        quantizer = self._quantizer(dimensions)
        margins = self.standard_errors * quantizer.standard_errors(
            left_codes, right_codes, self.threshold
        )
        return (
            quantizer.estimate(left_codes, right_codes) + margins
            >= self.threshold - _ROUNDING_TOLERANCE
        )

    def _confirm(
        self,
        is_candidate: np.ndarray,
        left_vectors: np.ndarray,
        right_vectors: np.ndarray,
    ) -> tuple:
        """Return the row and column indices of candidates whose exact cosine meets the threshold."""
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        meets_threshold = (
            left_vectors[rows] @ right_vectors[columns].T >= self.threshold
        )
        left_idx, right_idx = np.nonzero(
            meets_threshold & is_candidate[np.ix_(rows, columns)]
        )
        return rows[left_idx], columns[right_idx]

    def _quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self.quantizers:
            self.quantizers[dimensions] = Quantizer(dimensions, self.seed)
        return self.quantizers[dimensions]


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix of L2-normalized rows."""
    return normalize_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _shares_earlier_cell(
    left_cells: np.ndarray, right_cells: np.ndarray, cell: int
) -> np.ndarray:
    """Return whether each pair also shares a lower-numbered cell, where it is counted instead."""
    unique_cells, cell_idx = np.unique(
        np.vstack([left_cells, right_cells]), return_inverse=True
    )
    in_earlier_cell = np.zeros((len(left_cells), len(unique_cells)), bool)
    np.put_along_axis(
        in_earlier_cell, cell_idx[: len(left_cells)], left_cells < cell, axis=1
    )
    return in_earlier_cell[:, cell_idx[len(left_cells) :].T].any(axis=1)
