"""Near-duplicate documents through a forest of sorted MinHash signatures.

Every distinct text gets a sketch: one byte from each of 128 MinHash values of its word
shingles, so two texts agree in about as many bytes as their shingle sets are similar.
The sketches are sorted in sixteen orders, each starting at another byte. Texts that
share a long prefix stand next to each other in such an order, and how long a prefix that
takes follows from the region: a few bytes where texts differ, many within a crowd of
near copies. Neighbours whose sketches agree well enough are candidates, and a candidate
becomes a link only when the full shingle sets are similar enough.

These links of the nearest neighbours are a first pass. In a crowd a text may belong to a
group through one partner only, which may stand anywhere. So texts that agree in one of
many short pieces of the sketch form a region, and every region that still holds more than
one group is searched in full. In large regions each text first meets the one with the most
links, which mostly joins a crowd around its original at once; this is repeated with the
next such text as long as it joins a fair share of those it meets. Then the texts outside
the largest of these groups are compared with all others of their region that are not in
their group, in blocks of bounded size. Texts with equal shingle sets are one entry
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.id_filter import IdFilter, slot
from atlasweave.llm.row_map import map_rows
from atlasweave.llm.storage import stored
from atlasweave.llm.words import mix, shingle_set, similarity, word_hashes
from atlasweave.operators.components import connected_components
from atlasweave.session import ship_package

HASHES = 128
ORDERS = 16
NEAREST = 2
BLOCK = 1024
# A hub that links fewer of the texts it meets costs more than the comparison in blocks saves.
WORTHWHILE = 0.1
# Share of just similar enough pairs that may agree in no piece of their sketches.
MISSED_PAIRS = 1e-4
# A sketch of 128 bytes strays from the true similarity by 0.035 (standard deviation), so
# this allowance keeps all but about one in ten thousand pairs that are just similar enough.
SKETCH_ALLOWANCE = 0.13
FACTORS = (np.random.default_rng(7).integers(0, 2**32, HASHES) | 1).astype(np.uint32)


def sketch(shingles: np.ndarray) -> bytes:
    """One byte per hash function, taken from the smallest value over the shingles."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 4096):
        np.minimum(low, (values[start : start + 4096, None] * FACTORS).min(axis=0), out=low)
    return ((low * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """``id, text`` to ``id, n_shingles, key1, key2, sketch``; equal keys mean equal sets."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text in frame["text"]:
                s = shingle_set(word_hashes(text), shingle)
                keys = np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                out.append((len(s), keys[0], keys[1], sketch(s) if len(s) else None))
            made = pd.DataFrame(out, columns=["n_shingles", "key1", "key2", "sketch"])
            yield made.assign(id=frame["id"].to_numpy())[["id", "n_shingles", "key1", "key2", "sketch"]]

    return map_rows(docs, rows, "n_shingles long, key1 long, key2 long, sketch binary")


def neighbours(texts: DataFrame, window: int, agreement: float) -> DataFrame:
    """Pairs of ids whose sketches agree and stand within ``window`` places in some order.

    ``texts`` has ``id, sketch, component``; pairs within one component are left out.
    """
    step = HASHES // ORDERS
    turned = [
        F.struct(
            F.lit(t).alias("tree"),
            F.concat(F.substring("sketch", t * step + 1, HASHES), F.substring("sketch", 1, t * step)).alias("label"),
        )
        for t in range(ORDERS)
    ]
    entries = texts.select("id", "component", F.explode(F.array(*turned)).alias("e")).select("id", "component", "e.*")
    least = int(np.ceil(agreement * HASHES))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for frame in frames:
            block = frame if before is None else pd.concat([before, frame], ignore_index=True)
            labels = np.frombuffer(b"".join(block["label"]), np.uint8).reshape(-1, HASHES)
            ids, groups, trees = (block[c].to_numpy() for c in ("id", "component", "tree"))
            for back in range(1, min(window, len(block) - 1) + 1):
                near = np.count_nonzero(labels[back:] == labels[:-back], axis=1) >= least
                near &= (groups[back:] != groups[:-back]) & (trees[back:] == trees[:-back])
                at = np.flatnonzero(near)
                if len(at):
                    one, other = ids[at], ids[at + back]
                    yield pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other)})
            before = block.iloc[-window:]

    kind = texts.schema["id"].dataType.simpleString()
    ordered = entries.repartitionByRange("tree", "label").sortWithinPartitions("tree", "label")
    return ordered.mapInPandas(compare, f"a {kind}, b {kind}").distinct()


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``id, text`` to ``id, shingles`` for the wanted ids and perhaps a few others.

    The sorted distinct shingle hashes are cut to 32 bits: two of a document's shingles
    hardly ever meet, and a set takes half the room.
    """
    keep = IdFilter(wanted)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[keep.may_hold(frame["slot"])]
            sets = [np.unique(shingle_set(word_hashes(t), shingle).astype(np.uint32)).tobytes() for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "shingles": sets})

    return docs.where("id IS NOT NULL").withColumn("slot", slot("id")).mapInPandas(rows, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            similar = [
                similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= threshold
                for x, y in zip(frame["left"], frame["right"], strict=True)
            ]
            yield frame.loc[similar, ["a", "b"]]

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(check, f"a {kind}, b {kind}")


def piece_size(threshold: float) -> int:
    """The longest piece of a sketch in which nearly all similar pairs agree somewhere."""
    sizes = range(1, 9)
    return max((n for n in sizes if (1 - threshold**n) ** (HASHES // n) <= MISSED_PAIRS), default=1)


def open_regions(texts: DataFrame, links: DataFrame, met: DataFrame, threshold: float) -> DataFrame:
    """The texts of each region that holds several groups, once per region.

    Returns ``region, id, component, size, hub, loose``: the hub is the text with the most
    links that is not in ``met``, and loose texts are not in its group.
    """
    groups = connected_components(links).withColumnRenamed("node", "id")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    known = texts.join(groups, "id", "left").join(degree, "id", "left").join(met.withColumn("met", F.lit(True)), "id", "left")
    rank = F.when(F.col("met"), -1).otherwise(F.coalesce("links", F.lit(0)))
    size = piece_size(threshold)
    pieces = [F.xxhash64(F.lit(k), F.substring("sketch", k * size + 1, size)) for k in range(HASHES // size)]
    entries = stored(known.select("id", F.coalesce("component", "id").alias("component"), rank.alias("rank"), F.explode(F.array(*pieces)).alias("region")))
    regions = entries.groupBy("region").agg(
        F.count("*").alias("size"), F.max(F.struct("rank", "id", "component")).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    inside = entries.join(regions.where("low <> high"), "region")
    return stored(inside.select("region", "id", "component", "size", F.col("hub.id").alias("hub"), F.expr("component <> hub.component").alias("loose")))


def links_in_block(block: pd.DataFrame, threshold: float) -> Iterator[tuple]:
    """Links that join the groups of a block, found by comparing its loose texts with all."""
    sets = [np.frombuffer(s, np.uint32) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, code = np.unique(np.concatenate(sets), return_inverse=True)
    group, ids = pd.factorize(block["component"])[0], block["id"].to_numpy()
    for one in np.flatnonzero(block["loose"].to_numpy()):
        if (group == group[one]).all():
            continue
        held = np.zeros(len(distinct), bool)
        held[code[starts[one] : starts[one] + sizes[one]]] = True
        shared = np.add.reduceat(held[code], starts, dtype=np.int64)
        linked = np.flatnonzero((shared / (sizes + sizes[one] - shared) >= threshold) & (group != group[one]))
        yield from ((ids[one], ids[other]) for other in linked)
        group[np.isin(group, group[linked])] = group[one]


def links_in_regions(inside: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare the loose texts of every region with all its texts in other groups."""
    large = inside.where(F.col("size") > BLOCK)
    loose = large.where("loose").groupBy("region").agg(F.ceil(F.count("*") / BLOCK).alias("rows"))
    small = inside.where(F.col("size") <= BLOCK).withColumn("rows", F.lit(1).cast("long"))
    dealt = small.unionByName(large.join(loose, "region")).withColumn("columns", F.ceil(F.col("size") / BLOCK)).withColumn("place", F.xxhash64("id"))
    across = dealt.where("loose").withColumn("row", F.expr("pmod(place, rows)")).withColumn("column", F.explode(F.expr("sequence(0, columns - 1)")))
    down = dealt.where("NOT loose OR rows * columns > 1").withColumn("column", F.expr("pmod(place, columns)"))
    down = down.withColumn("row", F.explode(F.expr("sequence(0, rows - 1)"))).withColumn("loose", F.lit(False))
    key = ["region", "row", "column"]
    members = across.select(*key, "id", "component", "loose").union(down.select(*key, "id", "component", "loose")).join(sets, "id")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(frame: pd.DataFrame) -> pd.DataFrame:
            new = (frame[key] != frame[key].shift()).any(axis=1).to_numpy()
            ends = np.append(np.flatnonzero(new), len(frame))
            links = [link for start, end in zip(ends[:-1], ends[1:], strict=True) for link in links_in_block(frame.iloc[start:end], threshold)]
            return pd.DataFrame(links, columns=["a", "b"])

        waiting: list[pd.DataFrame] = []  # the last block, which may go on in the next frame
        for frame in frames:
            if not len(frame):
                continue
            last = (frame[key] == frame[key].iloc[-1]).all(axis=1).to_numpy()
            if last.all() and (not waiting or (waiting[0][key].iloc[0] == frame[key].iloc[0]).all()):
                waiting.append(frame)
                continue
            yield found(pd.concat([*waiting, frame[~last]], ignore_index=True))
            waiting = [frame[last]]
        if waiting:
            yield found(pd.concat(waiting, ignore_index=True))

    kind = inside.schema["id"].dataType.simpleString()
    return members.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents linked by similar sets of word shingles.

    Two documents are linked when the Jaccard similarity of their sets is at least
    ``threshold``. Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``
    (whether the row carries that smallest id). Texts that are NULL or have no words are
    linked with nothing. Rows that repeat an id and its text share their result; a row
    without an id is linked with nothing and kept. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(docs, shingle))
    texts = stored(
        signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("key1", "key2").agg(F.min("id").alias("id"), F.min("sketch").alias("sketch"))
    )
    agreement = threshold - SKETCH_ALLOWANCE

    nearest = stored(neighbours(texts.withColumn("component", F.col("id")), NEAREST, agreement))
    involved = nearest.select(F.col("a").alias("id")).union(nearest.select("b")).distinct()
    links = stored(confirmed(nearest, stored(shingle_sets(docs, involved, shingle)), threshold))

    met = texts.select("id").limit(0)
    inside = open_regions(texts, links, met, threshold)
    sets = stored(shingle_sets(docs, inside.select("id").distinct(), shingle))
    while not (large := inside.where(F.col("size") > BLOCK)).isEmpty():
        pairs = stored(large.where("loose").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
        new = stored(confirmed(pairs, sets, threshold))
        links = links.union(new)
        if new.count() <= WORTHWHILE * pairs.count():
            break
        met = met.union(large.select("hub")).distinct()
        inside = open_regions(texts, links, met, threshold)
    links = links.union(links_in_regions(inside, sets, threshold))
    groups = connected_components(links).withColumnRenamed("node", "first_id")

    named = texts.select("key1", "key2", F.col("id").alias("first_id")).join(groups, "first_id", "left")
    named = named.select("key1", "key2", F.coalesce("component", "first_id").alias("component_id"))
    linkable = F.when(F.expr("n_shingles > 0 AND id IS NOT NULL"), F.col("key1"))
    found = signed.select("id", "n_shingles", linkable.alias("key1"), "key2").join(named, ["key1", "key2"], "left")
    return found.select(
        F.col("id").alias(id_col),
        F.col("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("component_id", "id"))).alias("kept"),
    )
