"""Tests for reading, writing and aggregating packed binary files on disk."""

import math
import struct
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tallymill.jobs import packed as jobs
from tallymill.operators.packed import records
from tallymill.plans.packed import packed_file_create, packed_profile_estimate
from tallymill.plans.steps import u32_generate
from tallymill.sources.packed import (
    MAX_VALUE,
    read_chunks,
    estimate_num_tasks,
    write_packed,
)
from tests import brute_force, made_up
from tests.comparing import assert_rows, collect_rows

BOUNDARY_VALUES = [0, 1, 256, 2**31 - 1, 2**31, MAX_VALUE]


def _read_packed_values(directory):
    data = b"".join(file.read_bytes() for file in sorted(directory.glob("*.bin")))
    return [value for (value,) in struct.iter_unpack(">I", data)]


@pytest.fixture
def folder(tmp_path):
    input_dir = tmp_path / "packed files"
    (input_dir / "below").mkdir(parents=True)
    (input_dir / "extremes.bin").write_bytes(made_up.packed(*BOUNDARY_VALUES))
    (input_dir / "below" / "100%").write_bytes(b"\x00\x00\x01\x02")
    (input_dir / "empty.bin").touch()
    (input_dir / "cut.bin").write_bytes(made_up.packed(1, 2, 3) + b"\xff")
    (input_dir / "_SUCCESS").touch()
    return input_dir


def test_computes_stats_for_each_file_in_directory(spark, folder):
    assert_rows(
        jobs.compute_file_stats(spark, str(folder)),
        [
            ("extremes.bin", "ok", 24, 6, 8_589_934_847, 0, MAX_VALUE),
            ("below/100%", "ok", 4, 1, 258, 258, 258),
            ("empty.bin", "ok", 0, 0, 0, None, None),
            ("cut.bin", "damaged", 13, None, None, None, None),
        ],
    )


def test_file_larger_than_2_gib_is_fully_read(spark, tmp_path):
    path = tmp_path / "large.bin"
    with path.open("wb") as file:
        file.write(made_up.packed(7))
        file.seek(2**31)
        file.write(made_up.packed(MAX_VALUE))
    expected = ("large.bin", "ok", 2**31 + 4, 2**29 + 1, MAX_VALUE + 7, 0, MAX_VALUE)
    assert collect_rows(jobs.compute_file_stats(spark, str(path))) == [expected]


@pytest.mark.parametrize("chunk_bytes", [4, 16])
def test_positions_are_independent_of_chunk_size(spark, folder, chunk_bytes):
    chunks = read_chunks(spark, str(folder / "extremes.bin"), chunk_bytes)
    assert_rows(
        records.unpack_with_file_positions(chunks),
        [("extremes.bin", *pair) for pair in enumerate(BOUNDARY_VALUES)],
    )


def test_sort_skips_and_logs_corrupt_file(spark, folder, tmp_path, caplog):
    assert jobs.sort_files(spark, str(folder), str(tmp_path / "sorted")) == 28
    assert _read_packed_values(tmp_path / "sorted") == sorted([*BOUNDARY_VALUES, 258])
    assert "cut.bin" in caplog.text


def test_sort_distributes_skewed_value_across_tasks(spark, tmp_path):
    values = np.random.default_rng(0).integers(0, 2**32, 1_200_000)
    values[::2] = 2**31
    (tmp_path / "values.bin").write_bytes(values.astype(">u4").tobytes())
    jobs.sort_files(spark, str(tmp_path / "values.bin"), str(tmp_path / "sorted"))
    assert _read_packed_values(tmp_path / "sorted") == np.sort(values).tolist()
    file_sizes = [file.stat().st_size for file in (tmp_path / "sorted").glob("*.bin")]
    assert max(file_sizes) < 1.5 * 4 * len(values) / estimate_num_tasks(
        spark, 4 * len(values)
    )


def test_missing_path_raises_clear_error(spark, tmp_path):
    with pytest.raises(ValueError, match="does not exist"):
        jobs.compute_file_stats(spark, str(tmp_path / "absent.bin"))


def test_seeded_generation_is_independent_of_partitioning(spark, tmp_path):
    assert (
        jobs.create_random_files(spark, str(tmp_path), 4_000_003, seed=5) == 4_000_000
    )
    sequence = _read_packed_values(tmp_path)
    # A million draws from 2 ** 32 values are expected to produce about 116 duplicates.
    assert 60 < len(sequence) - len(set(sequence)) < 180
    write_packed(
        records.generate_random_chunks(spark, 1_000_000, seed=5, num_tasks=3),
        str(tmp_path),
        "payload",
    )
    assert _read_packed_values(tmp_path) == sequence
    jobs.create_random_files(spark, str(tmp_path), 4000, seed=6)
    assert len(_read_packed_values(tmp_path)) == 1000 and not set(
        _read_packed_values(tmp_path)
    ) & set(sequence[:1000])


def test_invalid_uint32_values_are_rejected_and_reported(spark, tmp_path, caplog):
    df = spark.createDataFrame(
        [("a", 258), ("a", None), ("a", -1), ("b", MAX_VALUE + 1)],
        "name string, number long",
    )
    index = jobs.export_column(df, str(tmp_path), "number", "name")
    assert_rows(index.drop("file_name"), [("a", 1, 2, 4), ("b", 0, 1, 0)])
    assert _read_packed_values(tmp_path) == [258]
    assert "Rejected 3 values" in caplog.text
    with pytest.raises(TypeError, match="not an integer"):
        write_packed(df, str(tmp_path), "name")


@pytest.mark.query(run=packed_file_create)
def test_created_files_have_requested_size_and_uniform_distribution(
    spark, result, tables
):
    count = (
        sum(len(chunk.payload) for chunk in brute_force.load(tables, "packed_chunks"))
        // 4
    )
    positions, values = zip(*collect_rows(u32_generate(spark, tables)))
    assert sorted(positions) == list(range(count))
    bucket_sizes = [
        sum(value >> 28 == bucket for value in values) for bucket in range(16)
    ]
    assert_rows(
        result, [(bucket, size, 4 * count) for bucket, size in enumerate(bucket_sizes)]
    )
    assert all(
        abs(size - count / 16) < 4 * math.sqrt(count / 16) for size in bucket_sizes
    )


@pytest.mark.query(run=packed_profile_estimate)
def test_approximate_profile_is_within_error_bounds(result, tables):
    chunks_by_file = brute_force.group_by(
        brute_force.load(tables, "packed_chunks"), lambda chunk: chunk.file_name
    )
    values_by_valid_file = {
        name: sorted(
            value
            for chunk in chunks
            for (value,) in struct.iter_unpack(">I", chunk.payload)
        )
        for name, chunks in chunks_by_file.items()
        if not any(len(chunk.payload) % 4 for chunk in chunks)
    }
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted(
        (name, len(values)) for name, values in values_by_valid_file.items() if values
    )
    for row in rows:
        values = values_by_valid_file[row.file_name]
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )
