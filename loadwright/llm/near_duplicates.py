"""Near-duplicate document detection using b-bit MinHash.

1. Deduplicate documents with identical shingle sets, keeping one representative of each.
2. Group the representatives into LSH buckets by band key.
3. Compare each member with the lowest-id member of its bucket. This connects most of a large
   duplicate group in linear time.
4. In buckets that still span several components, compare the members outside the largest component
   with all others, so that every edge that could merge two groups is checked.

Comparisons run in tiles of bounded size. Each tile is prefiltered on packed signatures, and full
shingle sets are joined in only for documents in a candidate pair. A tile emits only edges that
merge components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadwright.frames import column, repartition_if_small
from loadwright.llm.arrays import (
    as_matrix,
    from_binary,
    lengths_to_offsets,
    row_sums,
    take_rows,
)
from loadwright.llm.bloom import bloom_filter_join
from loadwright.llm.components import connected_components, with_components
from loadwright.llm.frames import unique_column_name, with_struct_fields
from loadwright.llm.minhash import MinHash
from loadwright.operators.joins import join_lookup
from loadwright.workspace import stored

# Per-document overhead added to the shingle count, so tiles are bounded in rows as well as bytes.
_ROW_WEIGHT = 1000

_TILE_KEY_COLUMNS = ["group", "tile"]
_TILE_MEMBER_COLUMNS = [
    *_TILE_KEY_COLUMNS,
    "id",
    "side",
    "component_id",
    "is_row",
    "is_column",
]


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_weight: int = 600_000,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the lowest id in its group) and `kept`.

    Every match is verified on the full sets of hashed shingles, and the threshold is inclusive.
    Each axis of a tile holds about `tile_weight` shingles; this does not affect the result.

    Null texts and texts without words have no shingles and never match. Rows with a null id never
    match and are kept. Texts are never truncated. Rows with the same id share a component, and each
    produces an output row. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        column(id_column).cast("bigint").alias("id"), column(text_column).alias("text")
    )
    sketches = stored(
        with_struct_fields(
            repartition_if_small(texts), minhash.bands(col("text"))
        ).drop("text")
    )
    representatives, duplicate_edges = _deduplicate_sketches(sketches)
    members = _find_candidate_buckets(representatives)
    member_texts = _get_member_texts(members, texts, sketches)
    shingle_sets = stored(
        with_struct_fields(member_texts, minhash.sets(col("text"))).drop("text")
    )

    star_groups = members.select(
        col("first_id").alias("group"),
        "id",
        "weight",
        (col("id") != col("first_id")).cast("bigint").alias("side"),
        col("id").alias("component_id"),
    )
    initial_components = connected_components(
        _find_verified_links(
            _assign_tiles(star_groups.distinct(), tile_weight), shingle_sets, minhash
        )
    )

    component = coalesce("component_id", "id")
    buckets = members.filter(col("bucket_size") > 2).join(
        initial_components, "id", "left"
    )
    buckets = buckets.select(
        col("key").alias("group"),
        "id",
        "weight",
        component.alias("side"),
        component.alias("component_id"),
    )
    edges = (
        _find_verified_links(_assign_tiles(buckets, tile_weight), shingle_sets, minhash)
        .union(initial_components)
        .union(duplicate_edges)
    )
    groups = with_components(sketches.select("id", "n_shingles"), edges)
    return groups.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    **options,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Ties on id go to the text that sorts first. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, minhash, id_column=id_column, **options)
    join_key = column(id_column).cast(docs.schema[id_column].dataType).alias(id_column)
    id_stats = (
        groups.dropna()
        .groupBy(join_key)
        .agg(F.min("kept").alias("kept"), count("*").alias("rows"))
    )
    affected_ids = stored(id_stats.filter(~col("kept") | (col("rows") > 1)))
    unaffected_docs = bloom_filter_join(
        docs, affected_ids.select(column(id_column)), id_column, "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select(column(id_column))
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rank_col = unique_column_name(docs, "_place")
    window = Window.partitionBy(column(id_column)).orderBy(
        options.get("text_column", "text")
    )
    duplicate_id_docs = bloom_filter_join(docs, duplicate_ids, id_column, "left_semi")
    ranked = duplicate_id_docs.withColumn(rank_col, row_number().over(window))
    return unaffected_docs.unionByName(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges from duplicates to their lowest id."""
    valid_sketches = sketches.filter((col("n_shingles") > 0) & col("id").isNotNull())
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("holders"),
        first("n_shingles").alias("n_shingles"),
        first("band_keys").alias("band_keys"),
    )
    representatives = stored(representatives)
    duplicate_digests = representatives.filter(col("holders") > 1).select(
        "digest", col("id").alias("first_id")
    )
    duplicates = join_lookup(
        valid_sketches.select("digest", "id"), duplicate_digests, ["digest"], "inner"
    )
    return representatives, duplicates.select("id", "first_id")


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with each bucket's size and lowest id."""
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    entries = representatives.select(explode("band_keys").alias("key"), "id", weight)
    buckets = entries.groupBy("key").agg(
        F.min("id").alias("first_id"), count("*").alias("bucket_size")
    )
    candidate_buckets = stored(buckets.filter(col("bucket_size") > 1))
    return stored(bloom_filter_join(entries, candidate_buckets, "key", "inner"))


def _get_member_texts(
    members: DataFrame, texts: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return the members' deduplicated texts. Deduplication shuffles only rows whose id repeats."""
    id_counts = stored(
        sketches.groupBy("id").count().join(members.select("id").distinct(), "id")
    )
    unique_ids, duplicate_ids = (
        id_counts.filter(predicate).select("id")
        for predicate in ("count = 1", "count > 1")
    )
    unique_id_texts = bloom_filter_join(
        repartition_if_small(texts), unique_ids, "id", "left_semi"
    )
    if duplicate_ids.isEmpty():
        return unique_id_texts
    return unique_id_texts.union(
        bloom_filter_join(texts, duplicate_ids, "id", "left_semi").distinct()
    )


def _assign_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Split each group into tiles so that any two members with a different `side` share a tile.

    Every member is hashed to a grid column. Members outside the side with the largest total weight
    are also hashed to a grid row. Each grid cell is a tile.
    """
    members = stored(members)
    side_weights = members.groupBy("group", "side").agg(F.sum("weight").alias("weight"))
    grids = side_weights.groupBy("group").agg(
        F.max(struct("weight", "side"))["side"].alias("heaviest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("rows"),
        ceil(F.sum("weight") / tile_weight).alias("columns"),
    )
    grid_members = join_lookup(
        members, stored(grids.filter(col("rows") > 0)), ["group"], "inner"
    )
    n_rows = col("rows")
    n_columns = col("columns")
    tile = col("tile")
    has_row = col("side") != col("heaviest")
    row_start = _hash_bucket(n_rows, 1) * n_columns
    column_index = _hash_bucket(n_columns, 2)
    column_tiles = sequence(column_index, n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(row_start, row_start + n_columns - 1)
    tiles = when(has_row, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    axis_flags = {
        "is_row": has_row & tile.between(row_start, row_start + n_columns - 1),
        "is_column": tile % n_columns == column_index,
    }
    return (
        grid_members.withColumn("tile", explode(tiles))
        .withColumns(axis_flags)
        .select(_TILE_MEMBER_COLUMNS)
    )


def _hash_bucket(n_buckets: Column, seed: int) -> Column:
    return pmod(xxhash64("id", lit(seed)), n_buckets)


def _find_verified_links(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough verified edges to connect all near-duplicate pairs in each tile."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        rows, columns, is_candidate = _find_candidate_pairs(tile, minhash)
        candidates = np.union1d(
            rows[is_candidate.any(axis=1)], columns[is_candidate.any(axis=0)]
        )
        return tile.select(_TILE_MEMBER_COLUMNS).take(candidates)

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_spanning_links(tile, minhash).T
        return pa.table(
            {"id": tile["id"].take(left), "other_id": tile["id"].take(right)}
        )

    with_signatures = tiles.join(shingle_sets.drop("shingles"), "id")
    prefiltered = with_signatures.groupBy(_TILE_KEY_COLUMNS).applyInArrow(
        prefilter_tile, tiles.schema.toNullable()
    )
    with_shingles = prefiltered.join(shingle_sets, "id")
    return stored(
        with_shingles.groupBy(_TILE_KEY_COLUMNS).applyInArrow(
            verify_tile, "id bigint, other_id bigint"
        )
    )


def _find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row and column indices, and a mask of pairs passing the size and signature filters."""
    rows, columns = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("is_row", "is_column")
    )
    sides = tile["side"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    signatures = as_matrix(tile["signature"], np.uint64)
    is_candidate = (
        minhash.estimate(signatures[rows], signatures[columns])
        >= minhash.least_estimate
    )
    is_candidate &= sides[rows, None] != sides[columns]
    is_candidate &= minhash.are_near(sizes[rows, None], sizes[columns])
    is_candidate &= minhash.are_near(sizes[columns], sizes[rows, None])
    return rows, columns, is_candidate


def _find_spanning_links(tile: pa.Table, minhash: MinHash) -> np.ndarray:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    rows, columns, is_candidate = _find_candidate_pairs(tile, minhash)
    common, rare, offsets = _split_shared_shingles(tile["shingles"].combine_chunks())
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component_id"].to_numpy().copy()
    in_row = np.zeros(rare.max(initial=0) + 1, bool)
    edges = []
    for row, candidate_mask, common_overlap in zip(
        rows, is_candidate, common[rows] @ common.T
    ):
        candidates = columns[candidate_mask & (components[columns] != components[row])]
        overlap = common_overlap[candidates].astype(np.int64)
        row_rare = rare[offsets[row] : offsets[row + 1]]
        if len(row_rare) and len(candidates):
            candidate_rare, candidate_offsets = take_rows(rare, offsets, candidates)
            in_row[row_rare] = True
            overlap += row_sums(in_row[candidate_rare], candidate_offsets)
            in_row[row_rare] = False
        for other in candidates[
            minhash.are_near(overlap, sizes[row] + sizes[candidates] - overlap)
        ]:
            if components[other] != components[row]:
                components[components == components[other]] = components[row]
                edges.append((row, other))
    return np.array(edges, np.int64).reshape(-1, 2)


def _split_shared_shingles(
    shingle_sets: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split shared shingles into dense and sparse representations by document frequency.

    Shingles in more than half of the sets form an indicator matrix, so one matrix product counts
    their overlap for all pairs. Other shared shingles are returned as flattened lists with offsets.
    """
    hashes, offsets = from_binary(shingle_sets, np.uint64)
    shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(shingles)
    doc_indices = np.repeat(np.arange(len(shingle_sets)), np.diff(offsets))
    is_common = 2 * doc_freq > len(shingle_sets)
    matrix = np.zeros((len(shingle_sets), is_common.sum()))
    in_matrix = is_common[shingles]
    matrix[doc_indices[in_matrix], (np.cumsum(is_common) - 1)[shingles[in_matrix]]] = 1
    in_lists = ((doc_freq > 1) & ~is_common)[shingles]
    return matrix, shingles[in_lists], lengths_to_offsets(row_sums(in_lists, offsets))
