"""Tests for parsing saved CSV files into cells, using synthetic files."""

import tracemalloc

import pyarrow as pa

from tickertone.operators import grids


def test_csv_batch_is_not_materialized_as_python_objects():
    files = pa.array([f"{n},12.5,13.5\n".encode() * 20 for n in range(5000)])
    tracemalloc.start()
    try:
        cells = grids._parse_csv_files(files)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < files.nbytes
    assert cells.to_pylist() == [[[str(n), "12.5", "13.5"]] * 20 for n in range(5000)]
    assert grids._parse_csv_files(files[:0]).to_pylist() == []
