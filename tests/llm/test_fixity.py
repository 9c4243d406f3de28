"""Tests for WARC I/O and replica fixity audits. All pages and file corruption are synthetic."""

import gzip
import hashlib
import shutil
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import fixity
from quayside.llm.fixity import FixityIndex, audit_replica, index_replica
from quayside.llm.warc import (
    build_page_record,
    read_segments,
    split_archive,
    write_archives,
)
from quayside.workspace import scratch_space
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_records

CAPTURED_AT = datetime(2024, 5, 1, tzinfo=UTC)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(number: int, n_words: int = 30) -> bytes:
    return build_page_record(
        number,
        f"https://example.org/{number}",
        generate_prose(number, n_words),
        CAPTURED_AT,
    )


def build_replica_index(spark, replica_dir, **archives: list[bytes]) -> FixityIndex:
    replica_dir.mkdir()
    for name, records in archives.items():
        (replica_dir / f"{name}.warc").write_bytes(b"".join(records))
    return index_replica(spark, str(replica_dir), f"{replica_dir}-index")


def test_writes_each_edge_case_page_once_with_deterministic_output(spark, tmp_path):
    pages = [
        (n, f"https://example.org/{n}", html)
        for n, html in enumerate(make_edge_case_texts())
    ]
    pages += [
        pages[3],
        (None, None, "no id"),
        (99, "https://example.org/a b\r\nForged: é", record(1).decode()),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    file_sizes = dict(
        write_archives(
            pages_df, str(tmp_path / "a"), CAPTURED_AT, archive_bytes=100_000
        ).collect()
    )
    write_archives(
        pages_df.repartition(3), str(tmp_path / "b"), CAPTURED_AT, archive_bytes=100_000
    )

    files = {
        path.name: path.read_bytes() for path in (tmp_path / "a").glob("*.warc.gz")
    }
    assert len(files) > 1 and file_sizes == {
        name: len(data) for name, data in files.items()
    }
    assert files == {
        path.name: path.read_bytes() for path in (tmp_path / "b").glob("*.warc.gz")
    }
    records = [
        (gzip.decompress(data[start:end]), headers)
        for data in files.values()
        for start, end, headers in split_archive(data)
    ]
    payloads = [
        content.partition(b"\r\n\r\n")[2][: int(headers["content-length"])]
        for content, headers in records
    ]
    assert sorted(payloads) == sorted((html or "").encode() for _, _, html in pages)
    assert not any("forged" in headers for _, headers in records)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "a"), CAPTURED_AT)


@settings(database=None, deadline=None)
@given(st.booleans(), st.integers(0, 2000), st.integers(0, 300), st.binary(max_size=20))
def test_segments_cover_every_byte_of_corrupted_archive(
    compressed, start, n_deleted, inserted
):
    records = [gzip.compress(record(n)) if compressed else record(n) for n in range(8)]
    data = b"".join(records)
    corrupted = data[:start] + inserted + data[start + n_deleted :]
    segments = list(split_archive(corrupted))
    assert segments[0].start == 0 and all(
        prev.end == curr.start for prev, curr in pairwise(segments)
    )
    assert corrupted[segments[-1].start :] == records[-1] and segments[-1].fields


@pytest.mark.parametrize("range_bytes", [1009, 4096])
def test_range_reads_match_sequential_read_and_cover_every_byte_once(
    spark, tmp_path, range_bytes
):
    nested = build_page_record(
        7,
        "https://example.org/nested",
        b"".join(map(record, range(8))).decode(),
        CAPTURED_AT,
    )
    records = [
        record(0),
        record(1, 900),
        record(2),
        nested,
        record(3),
        record(4),
        record(5, 400),
        record(6),
    ]
    archives = {
        "plain 100%.warc": records,
        "zipped.warc.gz": [gzip.compress(content, 0) for content in records],
    }
    for name, members in archives.items():
        # Insert junk bytes after a record that spans multiple ranges, and truncate the last record.
        archives[name] = b"".join([*members[:2], b"junk" * 300, *members[2:]])[:-20]
        (tmp_path / name).write_bytes(archives[name])

    with scratch_space(spark) as scratch:
        segments = read_segments(spark, str(tmp_path), scratch, range_bytes).collect()
    for name, data in archives.items():
        spans = sorted(
            (row.offset, row.offset + row.length, row)
            for row in segments
            if row.archive == name
        )
        assert [start for start, _, _ in spans] + [len(data)] == [0] + [
            end for _, end, _ in spans
        ]
        assert all(
            row.sha256 == hashlib.sha256(data[start:end]).hexdigest()
            for start, end, row in spans
        )
        readable = [(start, end) for start, end, row in spans if row.readable]
        assert len(readable) == 7 and readable == [
            (start, end) for start, end, headers in split_archive(data) if headers
        ]


def test_audit_locates_corruption_beyond_2_gib_offset(spark, tmp_path):
    n_zeros, last_record = 2**31 + 5, record(1)
    header = f"WARC/1.1\r\nContent-Length: {n_zeros}\r\n\r\n".encode()
    indexes = []
    for name, tail in {
        "trusted": last_record,
        "copy": last_record[:-10] + b"X" + last_record[-9:],
    }.items():
        (tmp_path / name).mkdir()
        # Write a sparse file so the first record's zero-filled payload uses no disk space.
        with open(tmp_path / name / "huge.warc", "wb") as file:
            file.write(header)
            file.seek(len(header) + n_zeros)
            file.write(b"\r\n\r\n" + tail)
        indexes.append(
            index_replica(
                spark,
                str(tmp_path / name),
                f"{tmp_path}/{name}-index",
                range_bytes=64 << 20,
            )
        )
    (result,) = audit_replica(*indexes).collect()
    assert (result.finding, result.found_offset) == (
        "altered",
        len(header) + n_zeros + 4,
    )


def test_audit_classifies_each_corruption_type(spark, tmp_path):
    a, b, c, d = map(record, range(4))
    altered_b = b[:-10] + b"X" + b[-9:]
    trusted_index = build_replica_index(
        spark,
        tmp_path / "t",
        same=[a, a, b],
        flip=[a, b, c],
        cut=[a, b, c],
        gone=[d],
        grown=[a],
    )
    replica_index = build_replica_index(
        spark,
        tmp_path / "c",
        same=[a, a, b],
        flip=[a, altered_b, c],
        cut=[a, c],
        gone=[],
        grown=[a, b"junk"],
    )
    findings_df = audit_replica(
        trusted_index, FixityIndex.load(spark, f"{tmp_path}/c-index")
    )
    assert sorted(
        map(
            tuple,
            findings_df.select(
                "archive", "finding", "expected_offset", "found_offset"
            ).collect(),
        )
    ) == [
        ("cut.warc", "missing", len(a), None),
        ("cut.warc", "moved", len(a + b), len(a)),
        ("flip.warc", "altered", len(a), len(a)),
        ("gone.warc", "missing", 0, None),
        ("grown.warc", "unexpected", None, len(a)),
        ("same.warc", "intact", None, None),
    ]
    assert replica_index.segments.filter("NOT readable").count() == 1


def test_audit_locates_bit_flip_by_comparing_single_leaf(spark, tmp_path, monkeypatch):
    trusted_index = build_replica_index(
        spark,
        tmp_path / "trusted",
        big=[gzip.compress(record(n, 900)) for n in range(900)],
    )
    shutil.copytree(tmp_path / "trusted", tmp_path / "copy")
    data = bytearray((tmp_path / "copy/big.warc").read_bytes())
    flip_offset = 2_222_222
    data[flip_offset] ^= 4
    (tmp_path / "copy/big.warc").write_bytes(data)

    segment_counts = []
    original_compare = fixity._compare_segments
    monkeypatch.setattr(
        fixity,
        "_compare_segments",
        lambda *args: segment_counts.append(args[0].count()) or original_compare(*args),
    )
    (result,) = to_records(
        audit_replica(
            trusted_index,
            index_replica(spark, str(tmp_path / "copy"), str(tmp_path / "copy-index")),
        )
    )
    assert result["finding"] == "altered" and not result["found_readable"]
    assert 0 <= flip_offset - result["expected_offset"] < result["expected_length"]
    assert segment_counts[0] < 30


def test_empty_replicas_have_no_findings(spark, tmp_path):
    assert write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"), CAPTURED_AT
    ).isEmpty()
    index = index_replica(spark, str(tmp_path / "none"), str(tmp_path / "index"))
    assert audit_replica(index, index).isEmpty()
