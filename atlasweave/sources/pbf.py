"""Binary map extracts (OSM PBF) as a Spark data source, read in parallel.

A PBF file is a run of blocks: a 4-byte big-endian length, a ``BlobHeader`` message (its
``type`` and the ``datasize`` of the blob that follows) and a ``Blob`` (raw or compressed
bytes). Each data block (``OSMData``) carries its own string table and decodes on its
own, so planning reads only the block headers to list offsets, and the executors decode
runs of blocks into Arrow batches, whole columns at a time. Node ids and coordinates in dense groups, way node lists and
relation member ids are stored as zigzag deltas; degrees are
``1e-9 * (offset + granularity * value)`` and timestamps count ``date_granularity``
milliseconds.

Register once per session with :func:`register`, then
``spark.read.format("osmpbf").load(path)``; ``path`` is one ``.pbf`` file or a folder of
them. The rows carry a ``type`` column (``node``, ``way``, ``relation``);
:func:`element_tables` splits them into the three element tables with their declared
schemas. A deleted element (``visible`` false in a history file) has NULL tags and, for a
node, NULL coordinates, as in the element tables.
"""

from __future__ import annotations

import lzma
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from atlasweave.schema import NODES, RELATIONS, WAYS

ELEMENT_ROWS = (
    "type string, id long, version int, ts timestamp, visible boolean, lon double, lat double, "
    "refs array<long>, members array<struct<type:string,ref:long,role:string>>, tags map<string,string>"
)
MEMBER_TYPES = ("node", "way", "relation")
BLOCKS_PER_PARTITION = 16
ELEMENT_FIELDS = {1: "node", 3: "way", 4: "relation"}
BATCH = pa.schema(
    {
        "type": pa.string(),
        "id": pa.int64(),
        "version": pa.int32(),
        "ts": pa.timestamp("us", "UTC"),
        "visible": pa.bool_(),
        "lon": pa.float64(),
        "lat": pa.float64(),
        "refs": pa.list_(pa.int64()),
        "members": pa.list_(pa.struct({"type": pa.string(), "ref": pa.int64(), "role": pa.string()})),
        "tags": pa.map_(pa.string(), pa.string()),
    }
)


# --- protobuf wire format -------------------------------------------------------------


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes) -> Iterator[tuple[int, int | bytes]]:
    """``(field number, value)``: an int for varints, bytes for length-delimited fields."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 0:
            value, pos = _varint(buf, pos)
        elif wire == 2:
            n, pos = _varint(buf, pos)
            value, pos = buf[pos : pos + n], pos + n
        elif wire == 1:
            value, pos = struct.unpack_from("<q", buf, pos)[0], pos + 8
        elif wire == 5:
            value, pos = struct.unpack_from("<i", buf, pos)[0], pos + 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
        yield field, value


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _varints(buf: bytes) -> np.ndarray:
    """The packed varints of a field, all at once: seven bits from each byte, the lowest first."""
    b = np.frombuffer(buf, np.uint8)
    if not len(b):
        return np.empty(0, np.uint64)
    last = np.flatnonzero(b < 0x80)
    first = np.append(0, last[:-1] + 1)
    place = np.arange(len(b)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((b & 0x7F).astype(np.uint64) << (7 * place).astype(np.uint64), first)


def _zigzag(v: np.ndarray) -> np.ndarray:
    return (v >> np.uint64(1)).astype(np.int64) ^ -(v & np.uint64(1)).astype(np.int64)


def _lists(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Packed varints of many elements: how many each has, and all values end to end."""
    joined = b"".join(buffers)
    upto = np.append(0, np.cumsum(np.frombuffer(joined, np.uint8) < 0x80))
    return np.diff(upto[np.cumsum([0, *map(len, buffers)])]), _varints(joined)


def _sums(deltas: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Running sums of zigzag deltas that start anew for every element."""
    running = np.append(0, np.cumsum(_zigzag(deltas)))
    return running[1:] - np.repeat(running[np.cumsum(counts) - counts], counts)


# --- file layout ----------------------------------------------------------------------


def _located(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI (local, HDFS or an object store) and the path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _opened(path: str):
    files, inner = _located(path)
    return files.open_input_file(inner)


def block_index(path: str) -> list[tuple[str, int, int]]:
    """``(type, blob offset, blob size)`` of every block, reading only the headers."""
    out = []
    with _opened(path) as f:
        size, pos = f.size(), 0
        while pos < size:
            f.seek(pos)
            (hlen,) = struct.unpack(">I", f.read(4))
            kind, datasize = "", 0
            for field, value in _fields(f.read(hlen)):
                if field == 1:
                    kind = bytes(value).decode()
                elif field == 3:
                    datasize = value
            out.append((kind, pos + 4 + hlen, datasize))
            pos += 4 + hlen + datasize
    return out


def _blob_data(raw: bytes) -> bytes:
    parts = dict(_fields(raw))
    size = parts.get(2)
    for field, unpack in (
        (1, bytes),
        (3, zlib.decompress),
        (4, lzma.decompress),
        (6, lambda b: pa.decompress(b, size, "lz4_raw", asbytes=True)),
        (7, lambda b: pa.decompress(b, size, "zstd", asbytes=True)),
    ):
        if field in parts:
            return unpack(parts[field])
    raise ValueError(f"blob in an unknown format: fields {sorted(parts)}")


# --- block decoding -------------------------------------------------------------------


class Block:
    """One ``PrimitiveBlock``: its string table and units, and its element groups."""

    def __init__(self, data: bytes):
        strings, self.groups = [], []
        units = {17: 100, 18: 1000, 19: 0, 20: 0}  # of coordinates and time, and where latitude and longitude start
        for field, value in _fields(data):
            if field == 1:
                strings = [bytes(s).decode("utf-8") for f2, s in _fields(value) if f2 == 1]
            elif field == 2:
                self.groups.append(value)
            elif field in units:
                units[field] = _signed64(value)
        self.strings = pa.array(strings, pa.string())
        self.grain, self.time_grain, self.lat_offset, self.lon_offset = units.values()

    def text(self, places: np.ndarray) -> pa.Array:
        return self.strings.take(pa.array(places, pa.int64()))

    def degrees(self, offset: int, values: np.ndarray, visible: np.ndarray) -> pa.Array:
        return pa.array(1e-9 * (offset + self.grain * values), mask=~visible)

    def rows(self, kind: str, ids, versions, stamps, known, visible, tags, **more: pa.Array) -> pa.RecordBatch:
        """A batch of one kind; ``tags`` has the number per element and all keys and values."""
        counts, keys, values = tags
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        columns = {
            "type": pa.repeat(kind, len(ids)),
            "id": pa.array(ids, pa.int64()),
            "version": pa.array(versions, pa.int32()),
            "ts": pa.array(stamps * self.time_grain * 1000, pa.int64(), mask=~known).cast(pa.timestamp("us", "UTC")),
            "visible": pa.array(visible),
            "tags": pa.MapArray.from_arrays(offsets, self.text(keys), self.text(values), mask=pa.array(~visible)),
        } | more
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(ids), f.type)) for f in BATCH], schema=BATCH)

    def dense_nodes(self, buf: bytes) -> pa.RecordBatch:
        parts = dict(_fields(buf))
        info = dict(_fields(parts.get(5, b"")))
        ids, lats, lons = (np.cumsum(_zigzag(_varints(parts.get(f, b"")))) for f in (1, 8, 9))
        size = len(ids)
        versions = _varints(info[1]).astype(np.int64) if 1 in info else np.zeros(size, np.int64)
        stamps = np.cumsum(_zigzag(_varints(info[2]))) if 2 in info else np.zeros(size, np.int64)
        visible = _varints(info[6]) > 0 if 6 in info else np.ones(size, bool)
        where = {"lon": self.degrees(self.lon_offset, lons, visible), "lat": self.degrees(self.lat_offset, lats, visible)}
        return self.rows("node", ids, versions, stamps, np.full(size, 2 in info), visible, _dense_tags(_varints(parts.get(10, b"")).astype(np.int64), size), **where)

    def elements(self, kind: str, messages: list[bytes]) -> pa.RecordBatch:
        """Elements stored one message each: only the messages are walked, their values decode together."""
        parts = [dict(_fields(m)) for m in messages]
        infos = [dict(_fields(p.get(4, b""))) for p in parts]
        versions = np.array([i.get(1, 0) for i in infos], np.int64)
        stamps = np.array([_signed64(i.get(2, 0)) for i in infos], np.int64)
        known, visible = np.array([2 in i for i in infos]), np.array([bool(i.get(6, 1)) for i in infos])
        ids = np.array([p.get(1, 0) for p in parts], np.uint64)

        def lists(field: int) -> tuple[np.ndarray, np.ndarray]:
            return _lists([p.get(field, b"") for p in parts])

        counts, keys = lists(2)
        tags = (counts, keys, lists(3)[1])
        if kind == "node":
            lat, lon = (_zigzag(np.array([p.get(f, 0) for p in parts], np.uint64)) for f in (8, 9))
            more = {"lon": self.degrees(self.lon_offset, lon, visible), "lat": self.degrees(self.lat_offset, lat, visible)}
            return self.rows(kind, _zigzag(ids), versions, stamps, known, visible, tags, **more)
        counts, found = lists(8 if kind == "way" else 9)
        offsets, refs = pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(_sums(found, counts))
        if kind == "way":
            more = {"refs": pa.ListArray.from_arrays(offsets, refs)}
        else:
            types = pa.array(MEMBER_TYPES).take(pa.array(lists(10)[1], pa.int64()))
            members = pa.StructArray.from_arrays([types, refs, self.text(lists(8)[1])], ["type", "ref", "role"])
            more = {"members": pa.ListArray.from_arrays(offsets, members)}
        return self.rows(kind, ids.astype(np.int64), versions, stamps, known, visible, tags, **more)


def _dense_tags(entries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tags of ``size`` nodes from keys and values in turn, with a 0 after each node."""
    if not len(entries):
        return np.zeros(size, np.int64), entries, entries
    ends = np.flatnonzero(entries == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    if (lengths % 2).any():  # some values are 0 too, an empty text: only a 0 in place of a key ends a node
        ends, at = [], 0
        while at < len(entries):
            if entries[at]:
                at += 2
            else:
                ends.append(at)
                at += 1
        lengths = np.diff(ends, prepend=-1) - 1
    pairs = np.delete(entries, ends).reshape(-1, 2)
    return lengths // 2, pairs[:, 0], pairs[:, 1]


def decode_block(data: bytes) -> Iterator[pa.RecordBatch]:
    """The rows of one ``PrimitiveBlock``, a batch for each kind in each of its groups."""
    block = Block(data)
    for group in block.groups:
        messages: dict[int, list[bytes]] = {}
        for field, value in _fields(group):
            messages.setdefault(field, []).append(value)
        for field, found in messages.items():
            if field == 2:
                yield from map(block.dense_nodes, found)
            elif field in ELEMENT_FIELDS:
                yield block.elements(ELEMENT_FIELDS[field], found)


# --- data source ----------------------------------------------------------------------


def pbf_files(path: str) -> list[str]:
    """The ``.pbf`` files at ``path`` (a file, or a folder searched one level deep)."""
    files, inner = _located(path)
    kind = files.get_file_info(inner).type
    if kind == FileType.NotFound:
        raise FileNotFoundError(f"map extract {path} does not exist")
    if kind == FileType.File:
        return [path]
    names = sorted(f.base_name for f in files.get_file_info(FileSelector(inner)) if f.base_name.endswith(".pbf"))
    if not names:
        raise FileNotFoundError(f"no .pbf file in {path}")
    return [f"{path.rstrip('/')}/{name}" for name in names]


class BlockRun(InputPartition):
    """A run of data blocks of one file: ``[(offset, size), ...]``."""

    def __init__(self, path: str, blocks: list[tuple[int, int]]):
        super().__init__((path, blocks))
        self.path = path
        self.blocks = blocks


class PbfReader(DataSourceReader):
    def __init__(self, path: str, blocks_per_partition: int):
        self.path = path
        self.blocks_per_partition = blocks_per_partition

    def partitions(self) -> list[BlockRun]:
        runs = []
        for f in pbf_files(self.path):
            data = [(off, size) for kind, off, size in block_index(f) if kind == "OSMData"]
            for i in range(0, len(data), self.blocks_per_partition):
                runs.append(BlockRun(f, data[i : i + self.blocks_per_partition]))
        return runs

    def read(self, partition: BlockRun) -> Iterator[pa.RecordBatch]:
        with _opened(partition.path) as f:
            for off, size in partition.blocks:
                f.seek(off)
                yield from decode_block(_blob_data(f.read(size)))


class PbfDataSource(DataSource):
    """``spark.read.format("osmpbf").load(path)``; option ``blocksPerPartition``."""

    @classmethod
    def name(cls) -> str:
        return "osmpbf"

    def schema(self) -> str:
        return ELEMENT_ROWS

    def reader(self, schema) -> PbfReader:
        path = self.options.get("path")
        if not path:
            raise ValueError("give the extract's path to load()")
        return PbfReader(path, int(self.options.get("blocksPerPartition", BLOCKS_PER_PARTITION)))


def register(spark: SparkSession) -> None:
    """Make the ``osmpbf`` format available in ``spark``."""
    from atlasweave.session import ship_package

    ship_package(spark)
    spark.dataSource.register(PbfDataSource)


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """Every element version of the extract at ``path``, one row each.

    Raises ``FileNotFoundError`` when ``path`` holds no extract.
    """
    pbf_files(path)
    register(spark)
    return spark.read.format("osmpbf").load(path)


def element_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(nodes, ways, relations)`` of :func:`read_elements` rows, with the declared schemas.

    Each of the three reads the rows anew: store them first when all are used.
    """

    def typed(kind: str, schema) -> DataFrame:
        return rows.where(F.col("type") == kind).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    return typed("node", NODES), typed("way", WAYS), typed("relation", RELATIONS)
