"""The PBF reader on bytes assembled by hand, independent of any writer."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from atlasweave.sources.pbf import _dense_tags, _lists, _sums, _varints, _zigzag, block_index, decode_block, element_tables, read_elements

# A made-up block: string table ["", "name", "a"]; one dense node (id 5, lat 100, lon -50
# in the default 100-nanodegree units, no tags); one way (id 7, name=a, refs 10, 11).
STRINGS = b"\x0a\x0b" + b"\x0a\x00" + b"\x0a\x04name" + b"\x0a\x01a"
DENSE = b"\x12\x0c" + b"\x12\x0a" + b"\x0a\x01\x0a" + b"\x42\x02\xc8\x01" + b"\x4a\x01\x63"
WAY = b"\x12\x0e" + b"\x1a\x0c" + b"\x08\x07" + b"\x12\x01\x01" + b"\x1a\x01\x02" + b"\x42\x02\x14\x02"
BLOCK = STRINGS + DENSE + WAY


def _file_bytes(kind: bytes, payload: bytes, compress: bool) -> bytes:
    blob = (b"\x10" + bytes([len(payload)]) + b"\x1a" if compress else b"\x0a")
    data = zlib.compress(payload) if compress else payload
    blob = blob + bytes([len(data)]) + data
    header = b"\x0a" + bytes([len(kind)]) + kind + b"\x18" + bytes([len(blob)])
    return struct.pack(">I", len(header)) + header + blob


def test_decode_block():
    node, way = (row for batch in decode_block(BLOCK) for row in batch.to_pylist())
    assert (node["type"], node["id"], node["version"], node["ts"], node["tags"]) == ("node", 5, 0, None, [])
    assert node["lon"] == pytest.approx(-5e-6) and node["lat"] == pytest.approx(1e-5)
    assert (way["type"], way["id"], way["refs"], way["tags"], way["lon"]) == ("way", 7, [10, 11], [("name", "a")], None)


def test_packed_numbers():
    large = (1 << 64) - 1
    buf = bytes([0, 1, 0x7F, 0x80, 0x01]) + b"\xff" * 9 + b"\x01"
    assert _varints(buf).tolist() == [0, 1, 127, 128, large]
    assert _varints(b"").tolist() == []
    assert _zigzag(np.array([0, 1, 2, large], np.uint64)).tolist() == [0, -1, 1, -(1 << 63)]
    counts, values = _lists([b"\x02\x02", b"", b"\x80\x01"])
    assert (counts.tolist(), values.tolist(), _sums(values, counts).tolist()) == ([2, 0, 1], [2, 2, 128], [1, 2, 64])


def test_tags_of_dense_nodes_with_empty_values():
    def tags(*entries, size):
        return [a.tolist() for a in _dense_tags(np.array(entries, np.int64), size)]

    assert tags(size=3) == [[0, 0, 0], [], []]
    assert tags(1, 2, 3, 4, 0, 0, 5, 6, 0, size=3) == [[2, 0, 1], [1, 3, 5], [2, 4, 6]]
    assert tags(1, 0, 0, 0, 5, 0, 3, 4, 0, size=3) == [[1, 0, 2], [1, 5, 3], [0, 0, 4]]


def test_block_index_and_read(spark, tmp_path):
    path = tmp_path / "tiny.osm.pbf"
    path.write_bytes(_file_bytes(b"OSMHeader", b"", False) + _file_bytes(b"OSMData", BLOCK, True))
    kinds = [k for k, _, _ in block_index(str(path))]
    assert kinds == ["OSMHeader", "OSMData"]
    nodes, ways, relations = element_tables(read_elements(spark, str(path)))
    assert [r.id for r in nodes.collect()] == [5]
    assert [(r.id, r.refs, r.tags) for r in ways.collect()] == [(7, [10, 11], {"name": "a"})]
    assert relations.count() == 0


def test_missing_file_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_elements(spark, str(tmp_path / "absent.osm.pbf"))
