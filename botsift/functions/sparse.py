"""Sparse matrix representation of an Arrow batch of documents, used inside tasks."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_PACKED_ENTRY = np.dtype([("column", "<i4"), ("count", "<i8")])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def vocabulary_indices(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index, or -1 for out-of-vocabulary terms."""
    return pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row and then by column."""

    num_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, num_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> "SparseRows":
        """Build a matrix by counting the occurrences of each (row, column) pair."""
        packed_coords, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(num_rows, packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts)

    @classmethod
    def from_entries(cls, entry_lists: pa.Array) -> "SparseRows":
        """Read lists of ``(column, value)`` structs sorted by column, or ``as_bytes`` output."""
        if entry_lists.type in (pa.binary(), pa.large_binary()):
            return cls._from_bytes(entry_lists.cast(pa.large_binary()))
        rows = np.repeat(np.arange(len(entry_lists)), list_lengths(entry_lists))
        columns, values = (
            field.to_numpy() for field in entry_lists.flatten().flatten()
        )
        return cls(len(entry_lists), rows, columns, values)

    @classmethod
    def _from_bytes(cls, packed: pa.LargeBinaryArray) -> "SparseRows":
        lengths = pc.binary_length(packed).to_numpy() // _PACKED_ENTRY.itemsize
        all_rows = pa.LargeListArray.from_arrays([0, len(packed)], packed)
        (joined,) = pc.binary_join(all_rows, pa.scalar(b"", packed.type))
        entries = np.frombuffer(joined.as_buffer(), _PACKED_ENTRY)
        rows = np.repeat(np.arange(len(packed)), lengths)
        return cls(len(packed), rows, entries["column"].copy(), entries["count"].copy())

    @classmethod
    def stack(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> "SparseRows":
        """Stack one or more rows, each given as ascending column indices and their values."""
        columns, values = zip(*rows, strict=True)
        row_indices = np.repeat(np.arange(len(rows)), list(map(len, columns)))
        return cls(
            len(rows), row_indices, np.concatenate(columns), np.concatenate(values)
        )

    @classmethod
    def merge(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        """Merge matrices that cover the same rows and have no overlapping entries."""
        rows = np.concatenate([matrix.rows for matrix in matrices])
        columns = np.concatenate([matrix.columns for matrix in matrices])
        values = np.concatenate([matrix.values for matrix in matrices])
        # The inputs are sorted runs, so a stable sort only has to merge them.
        order = np.argsort(
            rows << 32 | columns, kind="stable" if len(matrices) > 1 else None
        )
        return cls(matrices[0].num_rows, rows[order], columns[order], values[order])

    @cached_property
    def offsets(self) -> np.ndarray:
        """CSR row pointers: the start offset of each row, followed by the end of the last row."""
        return np.searchsorted(self.rows, np.arange(self.num_rows + 1))

    def slice(self, start: int, length: int) -> "SparseRows":
        """Return up to ``length`` rows beginning at ``start``."""
        entries = slice(*np.searchsorted(self.rows, [start, start + length]))
        num_rows = min(length, self.num_rows - start)
        return SparseRows(
            num_rows,
            self.rows[entries] - start,
            self.columns[entries],
            self.values[entries],
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        order = np.argsort(self.columns, kind="stable")
        num_columns = self.columns.max(initial=-1) + 1
        return SparseRows(
            num_columns, self.columns[order], self.rows[order], self.values[order]
        )

    def times(self, other: "SparseRows", num_columns: int) -> np.ndarray:
        """Multiply by a sparse matrix with ``num_columns`` columns, returning a dense array."""
        starts = other.offsets.take(self.columns, mode="clip")
        lengths = other.offsets.take(self.columns + 1, mode="clip") - starts
        other_indices = np.arange(lengths.sum()) + np.repeat(
            starts - lengths.cumsum() + lengths, lengths
        )
        output_indices = (
            np.repeat(self.rows * num_columns, lengths) + other.columns[other_indices]
        )
        products = np.repeat(self.values, lengths) * other.values[other_indices]
        return np.bincount(
            output_indices, products, self.num_rows * num_columns
        ).reshape(self.num_rows, num_columns)

    def renumbered(self, column_mapping: np.ndarray) -> "SparseRows":
        """Remap column indices, dropping columns that map to -1."""
        columns = column_mapping[self.columns]
        mask = columns >= 0
        return SparseRows(
            self.num_rows, self.rows[mask], columns[mask], self.values[mask]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values by row."""
        return np.bincount(self.rows, entry_values, self.num_rows).astype(
            np.float64, copy=False
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return self.row_sums(self.values * weights[self.columns])

    def fingerprints(self) -> np.ndarray:
        """Compute a 64-bit hash of each row. Values must be between 0 and 1."""
        entries = self.columns.astype(np.int64) << 32 | np.rint(
            self.values * 2**30
        ).astype(np.int64)
        hashes = np.zeros(self.num_rows, np.uint64)
        np.add.at(hashes, self.rows, pd.util.hash_array(entries))
        return hashes.view(np.int64)

    def tfidf(self, idf: np.ndarray) -> "SparseRows":
        """Weight counts by ``idf`` and L2-normalize each row. All-zero rows remain zero."""
        weighted = self.values * idf[self.columns]
        norms = np.sqrt(self.row_sums(weighted * weighted))
        return replace(
            self, values=weighted / np.where(norms > 0, norms, 1.0)[self.rows]
        )

    def as_lists(self, **fields: np.ndarray | pa.Array) -> pa.ListArray:
        """Build a list of structs for each row from fields that have one value per entry."""
        return self._by_row(
            pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    def as_bytes(self) -> pa.BinaryArray:
        """Serialize each row of a count matrix to a single binary value."""
        entries = np.empty(len(self.values), _PACKED_ENTRY)
        entries["column"], entries["count"] = self.columns, self.values
        buffers = [
            None,
            pa.py_buffer(self.offsets * entries.itemsize),
            pa.py_buffer(entries),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.num_rows, buffers).cast(
            pa.binary()
        )

    def as_vectors(self, num_columns: int) -> pa.StructArray:
        """Convert the rows to the Arrow layout of Spark ML sparse vectors."""
        fields = {
            "type": np.zeros(self.num_rows, np.int8),
            "size": np.full(self.num_rows, num_columns, np.int32),
            "indices": self._by_row(pa.array(self.columns, pa.int32())),
            "values": self._by_row(pa.array(self.values, pa.float64())),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _by_row(self, entry_values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), entry_values
        )
