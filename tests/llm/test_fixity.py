"""Tests for the fixity audit, using synthetic WARC files with injected corruption."""

import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from blotter.llm import warc
from blotter.llm.fixity import MerkleTrees, audit_folders, audit_replicas, read_replicas
from blotter.llm.record_hashes import hash_records_from_content, hash_records_from_paths
from blotter.llm.warc import FileByteView, iter_frames
from blotter.storage.scratch import working_tables
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset

FILE_SCHEMA = "replica string, archive string, content binary"


def record(number: int, body: bytes | None = None) -> bytes:
    body = generate_text(number, 40).encode() if body is None else body
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def flipped(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


RECORDS = [
    record(0, b"\r\n\r\n" + record(99)),
    record(1, b""),
    *map(record, range(2, 40)),
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
ARCHIVE_BYTES = b"".join(RECORDS)


@pytest.mark.parametrize("is_compressed", [False, True])
def test_frames_cover_corrupted_file_and_recover_intact_records(is_compressed):
    parts = [gzip.compress(x, mtime=0) if is_compressed else x for x in RECORDS]
    content, rng = b"".join(parts), random.Random(0)
    intact_frames = list(iter_frames(content, is_compressed))
    assert [(content[x.start : x.end], x.record_id) for x in intact_frames] == [
        (part, f"<{number}>") for number, part in enumerate(parts)
    ]
    for _ in range(300):
        frames = list(
            iter_frames(flipped(content, rng.randrange(len(content))), is_compressed)
        )
        assert [x.start for x in frames] + [len(content)] == [0] + [
            x.end for x in frames
        ]
        assert len(set(intact_frames) - set(frames)) <= 1


def test_audit_locates_each_corruption_type(spark):
    corrupted = {
        "sound": ARCHIVE_BYTES,
        "flipped": flipped(ARCHIVE_BYTES, OFFSETS[7] + 90),
        "cut": ARCHIVE_BYTES[: OFFSETS[38] + 70],
        "gap": ARCHIVE_BYTES[: OFFSETS[37]] + ARCHIVE_BYTES[OFFSETS[38] :],
        "longer": ARCHIVE_BYTES + record(40, b"x" * 100_000),
        "lost": None,
    }
    rows = [
        (x, name, corrupted[name] if x == "b" else ARCHIVE_BYTES)
        for name in corrupted
        for x in "abc"
    ]
    rows += [("a", "two", RECORDS[2]), ("b", "two", RECORDS[3]), rows[0], rows[4]]
    rows += [
        ("a", "emptied", b""),
        ("b", "emptied", RECORDS[2]),
        ("c", "emptied", RECORDS[2]),
    ]
    rows += [(None, "sound", b"?"), ("a", None, b"?"), ("stranger", "sound", b"?")]
    report = audit_replicas(
        documents(spark, rows, FILE_SCHEMA), "abc", range_bytes=1000, fanout=4
    )
    actual = report.select("archive", "replica", "verdict", "offset", "record_id")
    assert to_multiset(actual.filter("verdict != 'intact'")) == to_multiset(
        [
            ("flipped", "b", "altered", OFFSETS[7], "<7>"),
            ("cut", "b", "altered", OFFSETS[38], "<38>"),
            ("cut", "b", "missing", OFFSETS[39], "<39>"),
            ("gap", "b", "missing", OFFSETS[37], "<37>"),
            ("gap", "b", "moved", OFFSETS[37] + len(RECORDS[38]), "<39>"),
            ("longer", "b", "extra", OFFSETS[40], "<40>"),
            ("lost", "b", "absent", None, None),
            ("two", "a", "disputed", 0, "<2>"),
            ("two", "b", "disputed", 0, "<3>"),
            ("two", "c", "absent", None, None),
            ("emptied", "a", "missing", 0, "<2>"),
        ]
    )
    assert actual.filter("verdict = 'intact'").count() == 15
    assert (
        report.filter("archive = 'sound'").select("root_sha256").distinct().count() == 1
    )


def test_merkle_descent_expands_one_node_per_level(spark):
    rows = [(x, name, ARCHIVE_BYTES) for x in "ab" for name in ("sound", "flipped")]
    rows[1] = ("a", "flipped", flipped(ARCHIVE_BYTES, OFFSETS[21] + 90))
    with working_tables(spark, "trees") as store:
        records = store(hash_records_from_content(documents(spark, rows, FILE_SCHEMA)))
        trees = MerkleTrees.of(records, 1000, 4, store)
        expanded_counts = []
        leaves = trees.descend(
            lambda parents: expanded_counts.append(parents.count()) or store(parents)
        )
        assert expanded_counts == [1, 1, 1]
        assert leaves.select("archive", "position").collect() == [
            ("flipped", OFFSETS[21])
        ]


def test_audit_folders_locates_corruption_in_compressed_files(spark, tmp_path):
    members = [gzip.compress(x, mtime=0) for x in RECORDS]
    content = b"".join(members)
    offset = sum(map(len, members[:5]))
    for name in "abc":
        (tmp_path / name).mkdir()
        replica_content = flipped(content, offset + 150) if name == "c" else content
        (tmp_path / name / "crawl.warc.gz").write_bytes(replica_content)
    replica_dirs = {name: str(tmp_path / name) for name in "abc"}
    report = audit_folders(spark, replica_dirs, split_bytes=3000).filter(
        "verdict != 'intact'"
    )
    assert report.select("replica", "offset", "record_id").collect() == [
        ("c", offset, "<5>")
    ]


def test_empty_input(spark, tmp_path):
    assert audit_folders(spark, {"a": str(tmp_path)}).collect() == []
    assert audit_replicas(documents(spark, [], FILE_SCHEMA), "abc").collect() == []


def test_block_reads_match_in_memory_frames_and_hashes(monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_BYTES", 1000)
    content = ARCHIVE_BYTES + record(40, b"x" * 200_000) + b"?" * 65_534 + ARCHIVE_BYTES
    file = FileByteView(pa.BufferReader(content))
    frames = list(iter_frames(file, False))
    assert frames == list(iter_frames(content, False)) and len(frames) == 82
    assert all(
        x.sha256(file) == hashlib.sha256(content[x.start : x.end]).digest()
        for x in frames
    )


def test_split_reads_match_sequential_read_with_nested_records_and_corruption(
    spark, tmp_path
):
    members = b"".join(gzip.compress(x, mtime=0) for x in RECORDS)
    contents = {
        "sound 100%.warc": ARCHIVE_BYTES,
        "quoting.warc": RECORDS[2] + record(50, ARCHIVE_BYTES) + ARCHIVE_BYTES,
        "headless.warc": ARCHIVE_BYTES.replace(b"WARC/1.", b"WARC/?.", 25),
        "blank.warc": ARCHIVE_BYTES + bytes(9000) + RECORDS[2],
        "cut.warc": ARCHIVE_BYTES[: OFFSETS[20] + 3],
        "quoting.warc.gz": gzip.compress(record(50, members), 0, mtime=0)
        + flipped(members, 5000),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = read_replicas(spark, {"a": str(tmp_path)})
    with working_tables(spark, "splits") as store:
        assert to_multiset(
            hash_records_from_paths(files, OFFSETS[20], store)
        ) == to_multiset(hash_records_from_content(files))


def test_raises_if_file_changed_after_listing(spark, tmp_path):
    (tmp_path / "open.warc").write_bytes(ARCHIVE_BYTES)
    stale_listing = [("a", "open.warc", (tmp_path / "open.warc").as_uri(), OFFSETS[9])]
    files = documents(
        spark, stale_listing, "replica string, archive string, path string, length long"
    )
    with working_tables(spark, "splits") as store, pytest.raises(
        Exception, match="has changed"
    ):
        hash_records_from_paths(files, 1000, store)
