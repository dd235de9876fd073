import struct
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from haulcast.llm.checksums import crc32c
from haulcast.llm.records import TokenRecords, write_records
from haulcast.llm.tokenizing import ID_TYPE
from tests.llm.made_up import create_corpus_df, document, sorted_rows
from tests.support import latest_release_dir


def reference_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def parse_payloads(content):
    """Yield each record's payload, locating it by the length prefixes alone and verifying its checksums."""

    def masked_crc(data):
        checksum = reference_crc(data)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
        )

    while content:
        end = 12 + struct.unpack_from("<Q", content)[0]
        assert content[8:12] == masked_crc(content[:8]) and content[
            end : end + 4
        ] == masked_crc(content[12:end])
        yield content[12:end]
        content = content[end + 4 :]


def test_crc32c_matches_reference_for_variable_length_ranges():
    data = np.random.default_rng(1).integers(0, 256, 9000, np.uint8)
    sizes = np.array([0, 1, 2, 127, 128, 129, 256, 1000, 8191])
    expected = [
        reference_crc(data[start : start + size].tolist())
        for start, size in enumerate(sizes)
    ]
    assert crc32c(data, np.arange(len(sizes)), sizes).tolist() == expected
    assert crc32c(
        np.frombuffer(b"123456789", np.uint8), np.array([0]), np.array([9])
    ).tolist() == [0xE3069283]


def test_records_round_trip_all_documents_in_order(
    spark, odd_documents, odd_rows, encoder, ids_of, tight_limits, tmp_path
):
    output_dir = tmp_path / "with space and ü"
    write_records(odd_documents, encoder, 2, str(output_dir))
    records = TokenRecords.open(spark, str(output_dir))
    rows = records.read().collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]
    assert sorted_rows(actual) == sorted_rows(
        (row["doc_id"], [*ids_of(row["text"]), 2]) for row in odd_rows
    )
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows[:-2]) + [
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    shard_paths = sorted((latest_release_dir(output_dir) / "records").iterdir())
    stored_ids = [
        np.frombuffer(payload, "<u2").tolist()
        for path in shard_paths
        for payload in parse_payloads(path.read_bytes())
    ]
    assert len(shard_paths) > 1 and stored_ids == [ids for _, ids in actual]

    shuffled, same_seed, other_seed = (
        records.read_shuffled(seed).collect() for seed in (1, 1, 2)
    )
    assert (
        rows != shuffled == same_seed != other_seed
        and sorted(shuffled, key=lambda row: row.start) == rows
    )


def test_handles_token_ids_over_16_bits_and_empty_input(
    spark, encoder, ids_of, no_documents
):
    (row,) = (
        write_records(
            create_corpus_df(spark, [document(1, "wide ids")]), encoder, 70_000
        )
        .read()
        .collect()
    )
    assert np.frombuffer(row.ids, ID_TYPE).tolist() == [*ids_of("wide ids"), 70_000]
    empty_records = write_records(no_documents, encoder, 2)
    assert (
        empty_records.read().collect() == empty_records.read_shuffled(1).collect() == []
    )


def test_read_ignores_orphaned_shards_and_detects_corruption(spark, encoder, tmp_path):
    records = write_records(
        create_corpus_df(spark, [document(1, "some words")]), encoder, 2, str(tmp_path)
    )
    (shard_path,) = (latest_release_dir(tmp_path) / "records").iterdir()
    original = shard_path.read_bytes()
    shard_path.with_name("shard-000000-lost.records").write_bytes(original[:9])
    assert records.read().count() == 1
    # Simulate corruption: flip one bit in the length, its checksum, the payload or the footer, or truncate the file.
    bit_flipped = [
        original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        for offset in (0, 9, 13, len(original) - 1)
    ]
    for corrupted in [*bit_flipped, original[:-3]]:
        shard_path.write_bytes(corrupted)
        with pytest.raises(PythonException, match="corrupt record in shard-000000"):
            records.read().collect()
