"""Near-duplicate documents by a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with its own sequence of MinHash values and is stored as the sorted order of the labels.
A region is the set of documents that share a tree's first ``min_depth`` values.

1. Documents with equal shingle sets collapse into one.
2. In every tree a document descends as deep as its region still holds another one, and takes that neighbour with
   the longest common prefix. Dense regions thereby work at a greater depth than sparse ones.
3. Its best neighbours over all trees, and the most central document of its regions, are confirmed on full sets.
4. Regions that still hold several components are settled exactly, in tiles of bounded size. So a link is only lost
   if its ends share no region at all, which at 75% similarity happens to five pairs in a million.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from towerlake.llm import frames
from towerlake.llm.components import (
    connected_components,
    find_unresolved_members,
    with_component,
)
from towerlake.llm.frames import broadcast_if_small, materialise
from towerlake.llm.shards import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    distinct,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_shards,
)
from towerlake.operators.skew import top_per_group

_TAIL_DEPTH = 4
_SHINGLES_PER_DOCUMENT = 2_000


@dataclass(frozen=True)
class LshForestConfig:
    """Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard index of ``percent``.

    A pair of similarity s shares no region with probability (1 - s ** min_depth) ** trees. ``neighbours`` and
    ``tile_documents`` only divide the work and do not change the result. In a tile, a long document counts as several.
    """

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    min_depth: int = 4
    neighbours: int = 2
    tile_documents: int = 500

    def is_link(self, shared, size, other_size):
        """The test on set sizes, for arrays and columns alike."""
        return 100 * shared >= self.percent * (size + other_size - shared)


@frames.keeping_only_result
def near_duplicate_components(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it reaches) and ``kept``.

    Words end at ASCII white space and are compared with A-Z lowered. A text of fewer words than a shingle has
    one shingle; a null or wordless text has none and is linked with nothing. Shingles are compared by 64-bit hashes.
    Texts of any length count whole. Repeats of a row get the same answer, other columns are ignored, and no rows
    give no rows.
    """
    docs = frames.select_texts(docs)
    schema = "node long, n_shingles long, digest binary, regions array<long>, tails array<long>"
    signed = materialise(
        frames.map_batches(docs, partial(_compute_signatures, forest), schema)
    )
    worded = signed.filter(col("n_shingles") > 0)

    classes = worded.groupBy("digest").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    firsts = broadcast_if_small(
        materialise(classes.filter(col("first") != col("last")).drop("last"))
    )
    classed = signed.join(firsts, "digest", "left").withColumn(
        "first", coalesce("first", "node")
    )
    representatives = classed.filter(
        (col("n_shingles") > 0) & (col("node") == col("first"))
    )

    components = _cluster_documents(
        docs, _assign_buckets(representatives, forest), forest
    )
    members = classed.select(
        col("node").alias("doc_id"), "n_shingles", col("first").alias("node")
    )
    return with_component(members, broadcast_if_small(components)).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("doc_id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """One row for each component, with all its columns: the document with the smallest id, once."""
    rows = (
        near_duplicate_components(docs, forest)
        .groupBy("doc_id")
        .agg(count_if("kept").alias("kept"))
    )
    ids = broadcast_if_small(materialise(rows.filter(col("kept") > 1).select("doc_id")))
    repeated = docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")
    return frames.exclude_docs(docs, rows.filter(col("kept") != 1)).union(
        repeated.dropDuplicates(["doc_id"])
    )


def _assign_buckets(signed: DataFrame, forest: LshForestConfig) -> DataFrame:
    """The members of shared regions (``bucket``), each with its ``depth`` and ``neighbour`` in that tree.

    The trees are cut into ranges that end anywhere, also within a run of equal labels, so no region is too large.
    """
    labels = signed.select("node", "n_shingles", inline(arrays_zip("regions", "tails")))
    ordered = labels.toDF("node", "n_shingles", "bucket", "tail").orderBy(
        "bucket", "tail", "n_shingles", "node"
    )
    schema = "bucket long, node long, n_shingles long, depth long, neighbour long"
    return materialise(
        ordered.mapInArrow(partial(_find_prefix_neighbours, forest), schema)
    )


def _cluster_documents(
    docs: DataFrame, placed: DataFrame, forest: LshForestConfig
) -> DataFrame:
    involved = broadcast_if_small(
        materialise(placed.select(col("node").alias("doc_id")).distinct())
    )
    wanted = docs.join(involved, "doc_id", "left_semi")
    sets = materialise(
        frames.map_batches(
            wanted, partial(_shingle_batches, forest), "node long, shingles array<long>"
        )
    )

    pairs = (
        _generate_candidate_pairs(placed, forest)
        .join(sets, "node")
        .join(sets.toDF("other", "other_shingles"), "other")
    )
    sizes = (
        array_intersect("shingles", "other_shingles"),
        "shingles",
        "other_shingles",
    )
    confirmed = pairs.filter(
        forest.is_link(*(F.size(shingles).cast("long") for shingles in sizes))
    )
    components = connected_components(confirmed.select("node", "other"))

    mixed = materialise(
        find_unresolved_members(
            with_component(
                placed.select("bucket", "node", "n_shingles"),
                broadcast_if_small(components),
            )
        )
    )
    linkable = _filter_by_shared_shingles(
        sets.join(
            broadcast_if_small(materialise(mixed.select("node").distinct())), "node"
        ),
        forest,
    )
    regions = _deduplicate_buckets(
        mixed.select("bucket", "node", "n_shingles", "component").join(linkable, "node")
    )
    still_mixed = find_unresolved_members(
        regions, weight=ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    )
    members = still_mixed.join(sets.join(linkable, "node"), "node")
    return connected_components(
        components.union(_link_unmatched_members(members, forest))
    )


def _generate_candidate_pairs(placed: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Each document paired with its best neighbours and with the hub of its regions.

    The hub is the member that lies deepest over all trees. Among many edited copies it is the original, which they
    resemble more than they resemble each other.
    """
    votes = (
        placed.dropna()
        .groupBy("node", col("neighbour").alias("other"))
        .agg(F.sum("depth").alias("depth"))
    )
    nearest = top_per_group(
        votes, ["node"], [desc("depth"), "other"], forest.neighbours, "rank"
    )

    depths = placed.groupBy("node").agg(F.sum("depth").alias("hub_depth"))
    ranked = placed.join(depths, "node").select(
        "bucket", struct("hub_depth", "node", "n_shingles").alias("hub")
    )
    central = (
        ranked.groupBy("bucket")
        .agg(F.max("hub").alias("hub"))
        .select("bucket", "hub.*")
    )
    regions = placed.join(
        broadcast_if_small(
            materialise(central.toDF("bucket", "hub_depth", "hub", "hub_shingles"))
        ),
        "bucket",
    )
    sizes = col("n_shingles"), col("hub_shingles")
    hubs = (
        regions.filter(forest.is_link(F.least(*sizes), *sizes))
        .groupBy("node")
        .agg(max_by("hub", "hub_depth"))
    )

    pairs = (
        nearest.select("node", "other").union(hubs).filter(col("node") != col("other"))
    )
    return pairs.select(
        F.least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()


def _filter_by_shared_shingles(sets: DataFrame, forest: LshForestConfig) -> DataFrame:
    """The nodes that could be linked, as enough of their shingles occur in some other set.

    This clears the regions that only a common passage has filled, without comparing their members.
    """
    shingles = sets.select("node", explode("shingles").alias("shingle"))
    owners = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("sets")
    )
    private = owners.filter(col("sets") == 1).groupBy("node").count()
    sizes = (
        sets.groupBy("node")
        .agg(F.max(F.size("shingles")).cast("long").alias("size"))
        .join(private, "node", "left")
    )
    shared = col("size") - coalesce("count", lit(0))
    return broadcast_if_small(
        materialise(
            sizes.filter(forest.is_link(shared, col("size"), shared)).select("node")
        )
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Name each region after its members, so that documents which meet in several trees are compared once."""
    names = members.groupBy("bucket").agg(bit_xor(xxhash64("node")).alias("name"))
    renamed = (
        members.join(broadcast_if_small(materialise(names)), "bucket")
        .withColumn("bucket", col("name"))
        .drop("name")
    )
    return materialise(renamed.distinct())


def _link_unmatched_members(members: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Links between components, from comparing blocks of a region's strays with blocks of all its members."""

    def blocks(count: str):
        return ceil(col(count) / forest.tile_documents)

    def tiles(is_probe: bool, own: str, across: str):
        block = pmod(xxhash64("node"), blocks(own))

        def tile(other):
            row, column = (block, other) if is_probe else (other, block)
            return struct(
                lit(is_probe).alias("is_probe"),
                row.alias("row"),
                column.alias("column"),
            )

        return transform(sequence(lit(0), blocks(across) - 1), tile)

    as_target = tiles(False, "bucket_size", "strays")
    places = when(
        col("stray"), concat(tiles(True, "strays", "bucket_size"), as_target)
    ).otherwise(as_target)
    tiled = members.select("bucket", "component", "shingles", inline(places)).groupBy(
        "bucket", "row", "column"
    )
    return tiled.applyInArrow(
        lambda tile: _link_tile(forest, tile), "one long, other long"
    )


def _build_shingle_sets(forest: LshForestConfig, texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
    width = forest.shingle_words
    # Zeros after each text keep shingles from reaching into the next, and pad the only shingle of a short text.
    spaced = np.zeros(len(words.starts) + (len(texts) + 1) * width, np.uint64)
    spaced[np.arange(len(words.starts)) + words.owners() * width] = words.hashes()
    shingles = spaced[:-width]
    for ahead in range(1, width):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15) + spaced[ahead : ahead - width]
        )
    shingles = mix64(shingles).view(np.int64)
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _shingle_batches(forest: LshForestConfig, batches) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        sets = pa.array(
            _build_shingle_sets(forest, shard["text"]), pa.list_(pa.int64())
        )
        yield pa.record_batch({"node": shard["doc_id"], "shingles": sets})


def _compute_signatures(forest: LshForestConfig, batches) -> Iterator[pa.RecordBatch]:
    """Per tree, a hash of the first ``min_depth`` MinHash values, and one byte of each of the following."""
    depth = forest.min_depth + _TAIL_DEPTH
    multipliers = (
        mix64(np.arange(1, forest.trees * depth + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for shard in iter_shards(batches, 2**20):
        sets = _build_shingle_sets(forest, shard["text"])
        sizes = np.fromiter(map(len, sets), np.int64)
        values, starts = (
            np.concatenate(sets).astype(np.uint32),
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        least = np.zeros((len(multipliers), len(sets)), np.uint64)
        least[:, sizes > 0] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        levels = least.reshape(depth, forest.trees, len(sets))
        regions = np.arange(forest.trees, dtype=np.uint64)[:, None] << 32
        tails = np.uint64(0)
        for level in levels[: forest.min_depth]:
            regions = mix64(regions ^ level)
        for level in levels[forest.min_depth :]:
            tails = tails << 8 | mix64(level) & 0xFF
        per_document = np.arange(len(sets) + 1) * forest.trees
        yield pa.record_batch(
            {
                "node": shard["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "regions": list_array(regions.T.ravel().view(np.int64), per_document),
                "tails": list_array(tails.T.ravel().view(np.int64), per_document),
            }
        )


def _find_prefix_neighbours(
    forest: LshForestConfig, batches
) -> Iterator[pa.RecordBatch]:
    """In sorted labels, the longest common prefix is found directly before or after each one."""
    for batch in filter(len, batches):
        node, size, region, tail = (column.to_numpy() for column in batch.columns)
        differing = tail[1:] ^ tail[:-1]
        equal_bytes = sum(differing < 256**level for level in range(_TAIL_DEPTH))
        common = np.pad(
            np.where(region[1:] == region[:-1], forest.min_depth + equal_bytes, 0), 1
        )
        depth = np.maximum(common[:-1], common[1:])
        nearest = np.arange(len(node)) + np.where(common[1:] > common[:-1], 1, -1)
        possible = (depth > 0) & forest.is_link(
            np.minimum(size, size[nearest]), size, size[nearest]
        )
        # The regions at either end may go on in another batch.
        shared = (depth > 0) | (region == region[0]) | (region == region[-1])
        neighbour = pa.array(node[nearest], mask=~possible)
        columns = {
            "bucket": region,
            "node": node,
            "n_shingles": size,
            "depth": depth,
            "neighbour": neighbour,
        }
        yield pa.record_batch(columns).filter(shared)


def _link_tile(forest: LshForestConfig, tile: pa.Table) -> pa.Table:
    """Count each probe's overlaps through an inverted list of the targets; return only links that join something."""
    probes = tile.filter(tile["is_probe"])
    targets = tile.filter(pc.invert(tile["is_probe"]))
    sizes = pc.list_value_length(targets["shingles"]).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(targets["shingles"]).to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    holders = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    labels = targets["component"].to_numpy().copy()
    links = []
    for component, own in zip(probes["component"].to_pylist(), probes["shingles"]):
        own = own.values.to_numpy()
        low = shingles.searchsorted(own)
        high = shingles.searchsorted(own, "right")
        shared = np.bincount(
            holders[concat_ranges(low, high - low)], minlength=len(sizes)
        )
        linked = distinct(
            labels[forest.is_link(shared, sizes, len(own)) & (labels != component)]
        )
        links += [(component, other) for other in linked.tolist()]
        labels[np.isin(labels, linked)] = component
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["one", "other"])
