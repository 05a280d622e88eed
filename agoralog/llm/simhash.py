"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import per_batch, utf8
from agoralog.operators.graph import connected_components
from agoralog.session import staged

BITS = 64
SHINGLES_AT_ONCE = 1 << 14
# Sixteen reference fingerprints, derived from their numbers.
REFERENCES = [xxhash.xxh64_intdigest(str(i), 0) for i in range(16)]


def fingerprint(text: bytes, words: int = 3) -> bytes:
    """The SimHash of a text as 8 bytes, most significant first.

    A-Z are lower-cased and words end at ASCII white space. Each run of
    ``words`` words gives one 64-bit hash, repeats included; a shorter text is
    one run. A bit is set if more than half of the hashes have it. A text
    without words gives zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return bytes(8)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    words = min(words, len(tokens))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(tokens) - words + 1].tolist()
    ends = ends[words - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(starts)).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a signed 64-bit integer."""

    def run(batch: pa.RecordBatch):
        data, at = utf8(batch.column("text"))
        found = b"".join([fingerprint(data[a:b].tobytes(), words) for a, b in zip(at[:-1], at[1:])])
        values = np.frombuffer(found, ">i8").astype(np.int64)
        yield pa.record_batch([batch.column("id"), pa.array(values)], names=["id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return per_batch(source, run, "id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _masks(free: list[int], kept: int, blocks: int, max_bits: int) -> dict[int, list[int]]:
    """Masks that keep ``kept`` and all but ``max_bits`` blocks of the free bits, with the bits left free.

    Two fingerprints that agree on ``kept`` and differ in ``max_bits`` bits at
    most agree on at least one of the masks.
    """
    parts = [part.tolist() for part in np.array_split(free, min(blocks, len(free)))]
    out = {}
    for loose in combinations(range(len(parts)), min(max_bits, len(parts))):
        bits = sum(1 << b for i, part in enumerate(parts) if i not in loose for b in part)
        out[_signed(kept | bits)] = [b for i in loose for b in parts[i]]
    return out


def _pivot_distances(value: Column) -> list[Column]:
    """Hamming distances to the references, eight to a 64-bit integer."""
    distances = [F.bit_count(value.bitwiseXOR(F.lit(_signed(r)))).cast("long") for r in REFERENCES]
    packed = []
    for at in range(0, len(distances), 8):
        word = distances[at]
        for shift, distance in enumerate(distances[at + 1 : at + 8], 1):
            word = word.bitwiseOR(F.shiftleft(distance, 8 * shift))
        packed.append(word.alias(f"table{at // 8}"))
    return packed


def _within(left: str, right: str, max_bits: int) -> Column:
    """No coordinate of the pivot tables differs by more than ``max_bits``."""
    near = F.lit(True)
    for at in range(len(REFERENCES)):
        a, b = (
            F.shiftright(F.col(f"{side}.table{at // 8}"), 8 * (at % 8)).bitwiseAND(F.lit(255)) for side in (left, right)
        )
        near = near & (F.abs(a - b) <= max_bits)
    return near


def near_pairs(points: DataFrame, max_bits: int = 3, crowd: int = 1024) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Every fingerprint carries its distances to the references. A pair's
    distance is never less than the largest difference between those
    coordinates, so the join drops a pair on that bound first and counts
    differing bits only for the rest. To avoid comparing all pairs, the join
    runs within groups that agree on some blocks of bits, chosen so that every
    wanted pair meets in at least one. Groups of more than ``crowd``
    fingerprints are split again on their remaining bits, until at most ten
    are left free, so one fingerprint never meets more than ``crowd`` others
    in a group, and no pair is lost.
    """
    points = points.select("fingerprint", *_pivot_distances(F.col("fingerprint")))
    masks = _masks(list(range(BITS)), 0, max_bits + 2, max_bits)
    keyed = points.withColumn("mask", F.explode(F.array(*[F.lit(m) for m in masks])))
    pairs = None
    while True:
        keyed = keyed.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask")))
        crowded, splits = None, {}
        if max(map(len, masks.values())) > 10:
            crowded = staged(
                keyed.groupBy("mask", "part").count().filter(F.col("count") > crowd).select("mask", "part"), "crowded"
            )
            if crowded.isEmpty():
                crowded = None
        calm = keyed if crowded is None else keyed.join(crowded, ["mask", "part"], "left_anti")
        found = (
            calm.alias("a")
            .join(
                calm.alias("b"),
                (F.col("a.mask") == F.col("b.mask"))
                & (F.col("a.part") == F.col("b.part"))
                & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                & _within("a", "b", max_bits)
                & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits),
            )
            .select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))
        )
        pairs = found if pairs is None else pairs.unionByName(found)
        if crowded is None:
            return pairs.distinct()
        for mask, free in masks.items():
            splits[mask] = _masks(free, mask & ((1 << BITS) - 1), max_bits + 3, max_bits)
        finer = F.create_map(
            *[F.lit(x) if i % 2 == 0 else F.array(*[F.lit(m) for m in x]) for pair in splits.items() for i, x in enumerate(pair)]
        )
        keyed = keyed.join(crowded, ["mask", "part"], "left_semi").withColumn("mask", F.explode(finer[F.col("mask")]))
        masks = {mask: free for part in splits.values() for mask, free in part.items()}


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)``: every document with its group of near-duplicates.

    Documents are linked if their fingerprints differ in ``max_bits`` bits at
    most; a group is everything reachable over links and is named by its least
    id. Equal texts meet as one fingerprint before any pair is formed. A null
    text counts as empty, and all texts without words form one group with any
    fingerprint close to zero. A row with a null id is grouped like any other
    but never names a group. Repeated rows stay repeated. Other columns are
    ignored. An empty table gives an empty result.
    """
    marked = staged(fingerprints(docs, id_col, text_col, words), "fingerprints")
    points = staged(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "points")
    groups = connected_components(near_pairs(points, max_bits))
    rooted = points.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    names = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("id", "fingerprint", "component_id")
