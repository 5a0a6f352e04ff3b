"""Near-duplicate texts by SimHash fingerprints, found through the Golay code.

A fingerprint has 64 bits, each the majority vote of that bit in the hashes of
the text's word shingles. Texts link if their fingerprints differ in few bits.

Candidates are found without comparing all pairs. A fingerprint is cut into
three segments, each padded to the 24 bits of the extended Golay code. Every
24-bit string has one nearest codeword, or six at distance four, and two
strings that differ in at most one bit always share one. With four differing
bits over three segments, either two segments hold at most one each, and the
fingerprints share a codeword in both, or the bits fall 2, 2 and 0, and one
segment is equal. So a key for each pair of codewords and one for each whole
segment finds every link; the bit distance is then verified.

Equal fingerprints are reduced to one node first, and each bucket of a key
returns links that connect its groups, not all pairs, so that large groups of
copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import text_bytes, text_slices
from linetally.llm.components import connected_components
from linetally.operators.skew import salted_join
from linetally.session import materialize

SEED = 42
#: The keys find every link up to this distance.
MOST_BITS = 4
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Bands of which one is equal if at most four bits differ.
BANDS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Buckets up to this size compare their rows directly; larger ones split by bands first.
DIRECT = 4096
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return hashed(joined, SEED)
    starts = [0, *ends]
    hashes = [hashed(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parity of every 12-bit message, and for every syndrome the message errors of its nearest codewords."""
    parity = np.zeros(4096, dtype=np.int64)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY_POLYNOMIAL << (bit - 11)
        even = (message.bit_count() + rest.bit_count()) & 1
        parity[message] = rest << 1 | even
    errors: list[list[int]] = [[] for _ in range(4096)]
    weight = [9] * 4096
    for ones in range(5):
        for places in combinations(range(24), ones):
            error = sum(1 << place for place in places)
            syndrome = int(parity[error >> 12]) ^ (error & 4095)
            if ones <= weight[syndrome]:
                weight[syndrome] = ones
                errors[syndrome].append(error >> 12)
    # One or six nearest codewords; a single one fills all six places.
    return parity, np.array([(found * 6)[:6] for found in errors], dtype=np.int64)


def nearest_codewords(segment: np.ndarray) -> np.ndarray:
    """Messages of the nearest codewords of 24-bit strings, six columns, repeated where there is one."""
    parity, errors = golay_tables()
    message = segment >> 12
    return message[:, None] ^ errors[parity[message] ^ (segment & 4095)]


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct (row, key) pairs of unsigned 64-bit fingerprints."""
    parts = [(prints >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1) for start, width in SEGMENTS]
    words = [nearest_codewords(part) for part in parts]
    kinds = [part[:, None] for part in parts]
    kinds += [(words[a][:, :, None] << 12 | words[b][:, None, :]).reshape(len(prints), 36) for a, b in ((0, 1), (0, 2), (1, 2))]
    rows, keys = [], []
    for kind, values in enumerate(kinds):
        values = np.sort(values, axis=1)
        fresh = np.ones(values.shape, dtype=bool)
        fresh[:, 1:] = values[:, 1:] != values[:, :-1]
        rows.append(np.nonzero(fresh)[0])
        keys.append(values[fresh] << 3 | kind)
    return np.concatenate(rows), np.concatenate(keys)


def connect(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all rows within reach of each other, at most one for each row."""
    links = []
    left = np.arange(len(prints))
    while left.size:
        waiting, left = [left[0]], left[1:]
        while waiting and left.size:
            at = waiting.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links.append((np.full(len(found), nodes[at]), nodes[found]))
                waiting.extend(found)
    return links


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of equal values."""
    edges = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return np.concatenate(([0], edges)), np.concatenate((edges, [len(sorted_values)]))


def bucket_links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """Distinct links between the rows of every bucket; ``keys`` must be sorted."""
    starts, ends = runs(keys)
    sizes = ends - starts
    links = []
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    links.append((nodes[near], nodes[near + 1]))
    for start, end in zip(starts[sizes > 2], ends[sizes > 2]):
        own, named = prints[start:end], nodes[start:end]
        if end - start <= DIRECT:
            links += connect(own, named, max_bits)
            continue
        for first, width in BANDS:
            band = own >> np.uint64(first) & np.uint64((1 << width) - 1)
            order = np.argsort(band, kind="stable")
            for a, b in zip(*runs(band[order])):
                if b - a > 1:
                    links += connect(own[order[a:b]], named[order[a:b]], max_bits)
    return np.unique(np.column_stack([np.concatenate(side) for side in zip(*links)]), axis=0)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and component of every row of ``docs``.

    Returns the key, ``fingerprint`` (the 64 bits as a signed long) and
    ``component_id``, the smallest key reachable over links of at most
    ``max_bits`` differing bits (four at most), the row's own included. Letters
    A to Z count as lower case; words are runs of anything but ASCII white
    space. A text of fewer words than a shingle is one shingle; a null or empty
    text has fingerprint 0 and links like any other. Keys are integers. A row
    with a null key gets a fingerprint and the component of its exact copies, or
    null if it has none; repeated rows each get a row. Other columns are ignored.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"links of 0 to {MOST_BITS} differing bits can be found, not {max_bits}")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            values = [fingerprint(each, shingle) for each in text_bytes(batch.column("_text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(np.array(values, dtype=np.uint64).view(np.int64))], names=["_key", "fingerprint"]
            )

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            rows, keys = bucket_keys(prints.view(np.uint64))
            node = batch.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows]), pa.array(node[rows])], names=["bucket", "fingerprint", "node"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            found = bucket_links(rows[0], rows[1].view(np.uint64), rows[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns])
            if not rows.size:
                continue
            # The last bucket may go on in the next batch.
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last or held and held[-1][0, -1] != rows[0, 0]:
                yield linked(np.concatenate([*held, rows[:, :last]], axis=1))
                held = []
            held.append(rows[:, last:])
        if held:
            yield linked(np.concatenate(held, axis=1))

    keyed = docs.select(F.col(key).cast("bigint").alias("_key"), F.col(text).alias("_text"))
    prints = materialize(keyed.mapInArrow(digest, "_key bigint, fingerprint bigint"))
    nodes = prints.groupBy("fingerprint").agg(F.min("_key").alias("node"))
    buckets = nodes.where("node is not null").mapInArrow(spread, "bucket bigint, fingerprint bigint, node bigint")
    links = buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a bigint, b bigint")
    components = connected_components(links)
    reached = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # A large group of copies shares one fingerprint.
    return salted_join(reached, prints, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest key.

    Columns stay. Of rows with one key, one stays. Rows with a null key all stay.
    """
    found = near_duplicates(docs.select(key, text), key, text, shingle, max_bits)
    first = found.where(F.col(key) == F.col("component_id")).select(F.col(key).alias("_first")).distinct()
    kept = docs.join(first, F.col(key) == F.col("_first"), "left_semi").dropDuplicates([key])
    return kept.unionByName(docs.where(F.col(key).isNull()))
