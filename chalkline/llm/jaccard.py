"""Find all document pairs whose word shingle sets meet a Jaccard similarity threshold, and cluster them.

The input is modelled as a binary incidence matrix with one row per distinct set and one column per shingle.
Multiplying it by its transpose gives all pairwise intersection sizes. Only blocks of the product that can
contain a match are computed, using bounds derived from the set sizes alone:

1. Banding: two matching sets of known sizes differ in a bounded number of shingles. With more bands than
   that bound, some bands must be identical. Each set emits keys for enough of its bands, and sets with too
   few shared keys are pruned.
2. Blocking: sets that share a key are assigned to the same block. Blocks are split into tiles of bounded size.
3. Verification: each task multiplies two tiles to get overlap counts, and filters out pairs below the
   minimum overlap for their sizes.
4. Prefix filtering: when only components are needed, each tile of a large block is first compared with its
   parent in a tree. If the block still spans several components, its sets are re-blocked on their rarest
   shingles, with a prefix length based on set size. Shared boilerplate sorts last, so it does not create a
   block on its own.

There are no false negatives: nothing is sampled, estimated or capped. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from chalkline.operators.components import connected_components
from chalkline.operators.lookup import salted_lookup, with_group_aggregates
from chalkline.scratch import working_folder

# Target number of matrix entries per tile. Each row costs its shingle count plus a fixed overhead for the
# overlap counts, which limits a tile to roughly 400 rows.
TILE_ENTRIES = 400_000
ROW_ENTRIES = 1024

# Branching factor of the tile tree in the first pass over a large block. Bounds how often a text is replicated.
FAN_OUT = 64

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` is one shingle.

    On bytes, ``lower`` only affects A to Z and ``split`` only recognises ASCII whitespace.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 29)) * MIX + hashes[
            offset : offset + len(shingles)
        ]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def band_keys(shingles: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, int]:
    """Return a set's band keys and the minimum number it must share with any matching set.

    A pair is matched in the size class of its larger set; class boundaries are powers of two. All sets in a class
    split the hash space into the same bands and rank them by descending shingle count. If two sets differ in
    at most d shingles, at most d bands differ, so their first k common bands are among the first d + k of
    each. Requiring k > 1 filters out sets that only share a quoted passage.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64), 1
    num, denom = threshold.as_integer_ratio()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), shingles.cumsum()))

    keys, required_counts = [], []
    max_match_size = size * denom // num
    for size_class in range(
        (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
    ):
        size_limit = 1 << size_class
        class_max_diff = 2 * size_limit * (denom - num) // (denom + num)
        max_diff = min(
            size * (denom - num) // num,
            (size + size_limit) * (denom - num) // (denom + num),
        )
        min_shared = 1 + class_max_diff // 8
        n_bands = class_max_diff + 2 * min_shared

        band_starts = np.arange(n_bands, dtype=np.uint64) * np.uint64(2**64 // n_bands)
        offsets = np.append(shingles.searchsorted(band_starts), size)
        top_bands = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[
            : max_diff + min_shared
        ]
        band_sums = (
            prefix_sums[offsets[top_bands + 1]] - prefix_sums[offsets[top_bands]]
        )
        keys.append(band_sums + (band_starts[top_bands] + np.uint64(size_class)) * MIX)
        required_counts.append(min_shared)
    return np.concatenate(keys).view(np.int64), min(required_counts)


def compute_overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Multiply two tiles of the incidence matrix to get the intersection size of every left/right pair of sets."""

    def sort_by_column(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        columns = np.concatenate(sets)
        order = columns.argsort()
        return (
            columns[order],
            np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
                order
            ],
        )

    def build_dense_panel(
        columns: np.ndarray, rows: np.ndarray, n_rows: int, panel_columns: np.ndarray
    ) -> np.ndarray:
        span = slice(
            columns.searchsorted(panel_columns[0]),
            columns.searchsorted(panel_columns[-1], "right"),
        )
        positions = panel_columns.searchsorted(columns[span])
        in_panel = panel_columns[positions] == columns[span]
        panel = np.zeros((n_rows, len(panel_columns)), np.float32)
        panel[rows[span][in_panel], positions[in_panel]] = 1
        return panel

    left_columns, left_rows = sort_by_column(left)
    right_columns, right_rows = sort_by_column(right)
    first_match = right_columns.searchsorted(left_columns)
    match_counts = right_columns.searchsorted(left_columns, "right") - first_match
    overlaps = np.zeros((len(left), len(right)), np.int32)

    # For sparse columns, pair each entry with its first match, then its second, and so on.
    is_dense = match_counts > 16
    entries, offset = np.flatnonzero(~is_dense), 0
    while len(entries := entries[match_counts[entries] > offset]):
        flat_indices = (
            left_rows[entries] * len(right) + right_rows[first_match[entries] + offset]
        )
        np.add.at(overlaps.reshape(-1), flat_indices, np.int32(1))
        offset += 1

    # Multiply columns shared by many rows as dense panels, which is much faster than counting pair by pair.
    dense_columns = np.unique(left_columns[is_dense])
    for start in range(0, len(dense_columns), 1024):
        panel_columns = dense_columns[start : start + 1024]
        left_panel = build_dense_panel(
            left_columns, left_rows, len(left), panel_columns
        )
        right_panel = build_dense_panel(
            right_columns, right_rows, len(right), panel_columns
        )
        overlaps += (left_panel @ right_panel.T).astype(np.int32)
    return overlaps


def _local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label a task's nodes 0, 1, ... with the smallest node in their component, given edges from ``a`` to ``b``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _build_candidate_blocks(
    docs: DataFrame, scratch_dir: str, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Run banding and blocking (steps 1 and 2) and return four DataFrames.

    - sizes: ``doc_id, n_shingles`` for every row of ``docs``;
    - duplicate edges: ``a, b`` from each set's representative (its smallest id) to other ids with the same set;
    - members: ``block, doc_id, size, entries`` for the representatives that may have a match;
    - texts: ``doc_id, text`` for those representatives.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                sets = [
                    shingle_set(text.as_py(), shingle_words) for text in chunk["text"]
                ]
                keys, required_counts = zip(
                    *(band_keys(shingles, threshold) for shingles in sets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [xxh3_128_digest(shingles) for shingles in sets],
                        "keys": pa.array(keys, pa.list_(pa.int64())),
                        "needs": required_counts,
                    }
                )

    schema = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, needs bigint"
    docs.mapInArrow(compute_signatures, schema).write.option(
        "parquet.enable.dictionary", False
    ).parquet(f"{scratch_dir}/sets")
    signatures = spark.read.schema(schema).parquet(f"{scratch_dir}/sets")

    valid_signatures = signatures.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    duplicate_sets = (
        valid_signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("a"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    duplicate_edges = (
        valid_signatures.join(duplicate_sets.hint("rebalance"), "digest")
        .filter(col("a") != col("doc_id"))
        .select("a", col("doc_id").alias("b"))
    )

    # Use the smallest doc_id for each key as its block id. Near-duplicates share most of their keys, so
    # hundreds of keys collapse into a few blocks.
    doc_keys = (
        valid_signatures.groupBy("digest", "n_shingles", "needs")
        .agg(F.min("doc_id").alias("doc_id"), first("keys").alias("keys"))
        .select("doc_id", explode("keys").alias("key"))
    )
    shared_keys = (
        doc_keys.groupBy("key")
        .agg(F.min("doc_id").alias("block"), count("*").alias("holders"))
        .filter(col("holders") > 1)
        .drop("holders")
    )
    shared_keys.write.parquet(f"{scratch_dir}/shared_keys")
    bounds = valid_signatures.groupBy("doc_id").agg(
        F.min("needs").alias("needs"),
        F.min("n_shingles").alias("size"),
        (F.max("n_shingles") + ROW_ENTRIES).alias("entries"),
    )
    members = (
        doc_keys.join(
            spark.read.schema(shared_keys.schema).parquet(f"{scratch_dir}/shared_keys"),
            "key",
        )
        .groupBy("doc_id")
        .agg(count("*").alias("shared"), collect_set("block").alias("blocks"))
        .join(bounds, "doc_id")
        .filter(col("shared") >= col("needs"))
        .select(explode("blocks").alias("block"), "doc_id", "size", "entries")
    )
    members.write.parquet(f"{scratch_dir}/members")
    members = spark.read.schema(members.schema).parquet(f"{scratch_dir}/members")

    docs.join(members, "doc_id", "left_semi").distinct().write.parquet(
        f"{scratch_dir}/texts"
    )
    texts = spark.read.schema(docs.schema).parquet(f"{scratch_dir}/texts")
    return signatures.select("doc_id", "n_shingles"), duplicate_edges, members, texts


def _multiply_tiles(
    tiled: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    spanning: bool,
) -> DataFrame:
    """Multiply the ``tile`` of each ``block, doc_id`` by its ``partners`` and return matches as edges ``a, b`` (step 3).

    Both tiles must list each other in ``partners``. With ``spanning``, each task emits only a spanning forest,
    which preserves connectivity with fewer edges than the task has rows.
    """
    num, denom = threshold.as_integer_ratio()
    tile = col("tile")
    tile_pair_docs = (
        tiled.join(texts, "doc_id")
        .withColumn("partner", explode("partners"))
        .select(
            "block",
            least(tile, "partner").alias("left_tile"),
            greatest(tile, "partner").alias("right_tile"),
            (tile <= col("partner")).alias("is_left"),
            (tile >= col("partner")).alias("is_right"),
            "doc_id",
            "text",
        )
    )

    def multiply_tile_pair(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        left = np.flatnonzero(rows["is_left"].to_numpy())
        right = np.flatnonzero(rows["is_right"].to_numpy())
        if not len(left) or not len(right):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        sets = [shingle_set(text, shingle_words) for text in rows["text"].to_pylist()]
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = compute_overlap_counts(
            [sets[row] for row in left], [sets[row] for row in right]
        )

        # overlap / (x + y - overlap) >= t if and only if overlap >= (x + y) * t / (1 + t), rounded up here.
        min_overlap = (
            np.add.outer(sizes[left], sizes[right]) * num + denom + num - 1
        ) // (denom + num)
        left_hits, right_hits = np.nonzero(overlaps >= np.maximum(min_overlap, 1))
        a, b = left[left_hits], right[right_hits]
        if spanning:
            ids, row_to_node = np.unique(ids, return_inverse=True)
            a = _local_connected_components(len(ids), row_to_node[a], row_to_node[b])
            b = np.arange(len(ids))
        return pa.table(
            {"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])}
        )

    edges = tile_pair_docs.groupBy("block", "left_tile", "right_tile").applyInArrow(
        multiply_tile_pair, "a bigint, b bigint"
    )
    return edges.filter(col("a") != col("b"))


def _hash_to_tile(n_tiles: Column) -> Column:
    return pmod(xxhash64("block", "doc_id"), n_tiles)


def _split_into_tiles(members: DataFrame, tile_entries: int) -> DataFrame:
    """Add each member's ``tile`` and its block's tile count (``tiles``), dropping single-row blocks."""
    n_tiles = least(count("*"), ceil(F.sum("entries") / tile_entries))
    aggregates = [count("*").alias("rows"), n_tiles.alias("tiles")]
    with_block_stats = with_group_aggregates(
        members, "block", ["doc_id"], *aggregates, having=col("rows") > 1
    )
    return with_block_stats.drop("rows").withColumn("tile", _hash_to_tile(col("tiles")))


def _neighbours_in_tree(tile: Column, n_tiles: Column) -> Column:
    """Return an array of a tile's parent and children. The root tile is its own parent."""
    first_child = tile * FAN_OUT + 1
    last_child = least((tile + 1) * FAN_OUT, n_tiles - 1)
    children = when(
        first_child <= last_child, sequence(first_child, last_child)
    ).otherwise(array())
    return array_prepend(children, floor(greatest(tile - 1, lit(0)) / FAN_OUT))


def _build_prefix_index(
    rows: DataFrame, scratch_dir: str, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Index each document by the shingles that could be the rarest it shares with a match in another component.

    ``rows`` has ``doc_id, text, component_id`` and ``is_main``, true if that component is the largest in some block.
    Only shingles found in multiple components count. Sorted by ascending frequency, the number remaining from each
    position bounds the overlap, and hence the maximum size of a match (``largest_partner``). Each shingle gets one
    reference component, preferably a main one; rows from any other component are flagged ``is_stray``.
    """
    spark, (num, denom) = rows.sparkSession, threshold.as_integer_ratio()

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                sets = [
                    shingle_set(text.as_py(), shingle_words).view(np.int64)
                    for text in chunk["text"]
                ]
                yield chunk.drop_columns("text").append_column(
                    "columns", pa.array(sets, pa.list_(pa.int64()))
                )

    schema = (
        "doc_id bigint, component_id bigint, is_main boolean, columns array<bigint>"
    )
    sets = rows.select("doc_id", "component_id", "is_main", "text").mapInArrow(
        add_shingles, schema
    )
    sets.write.parquet(f"{scratch_dir}/columns")
    incidence = (
        spark.read.schema(schema)
        .parquet(f"{scratch_dir}/columns")
        .withColumn("size", F.size("columns").cast("bigint"))
        .select(
            "doc_id",
            "component_id",
            "is_main",
            "size",
            explode("columns").alias("column"),
        )
    )
    size, shared = col("size"), col("shared")
    shared_shingles = with_group_aggregates(
        incidence,
        "column",
        ["doc_id"],
        count("*").alias("holders"),
        F.min(size).alias("smallest"),
        coalesce(
            F.min(when(col("is_main"), col("component_id"))), F.min("component_id")
        ).alias("main"),
        (F.min("component_id") != F.max("component_id")).alias("is_shared"),
        having=col("is_shared"),
    )

    entry = struct("holders", "column", "smallest", "main")
    prefix_length = F.size(shared) - ceil(size * num / denom) + 1
    return (
        shared_shingles.groupBy("doc_id", "component_id", size)
        .agg(sort_array(collect_list(entry)).alias("shared"))
        .filter(prefix_length > 0)
        .withColumn("n_shared", F.size(shared).cast("bigint"))
        .select(
            "doc_id",
            "component_id",
            size,
            "n_shared",
            posexplode(F.slice(shared, 1, prefix_length.cast("int"))),
        )
        .withColumn(
            "largest_partner",
            floor((col("n_shared") - col("pos")) * (denom + num) / num) - size,
        )
        .filter(col("largest_partner") >= col("col.smallest"))
        .withColumn("is_stray", col("component_id") != col("col.main"))
        .select("col.column", "doc_id", size, "largest_partner", "is_stray")
        .checkpoint()
    )


def _find_cross_component_candidates(prefix_index: DataFrame) -> DataFrame:
    """Re-block the output of ``_build_prefix_index``, keeping rows that could match across components (step 4).

    Such a match needs a probe row outside the reference component (``seeks``) and a target row small enough to
    match it (``is_sought``). Shingles with the same minimum and maximum ``is_stray`` id mostly cover the same rows,
    so they are merged into one block.
    """
    size = col("size")
    max_match_size = col("largest_partner")
    is_non_reference = col("is_stray")
    non_reference_id = when(is_non_reference, col("doc_id"))
    with_size_bounds = with_group_aggregates(
        prefix_index,
        "column",
        ["doc_id"],
        count("*").alias("rows"),
        F.min(size).alias("smallest"),
        F.max(when(is_non_reference, max_match_size)).alias("largest"),
        xxhash64(F.min(non_reference_id), F.max(non_reference_id)).alias("block"),
        having=(col("rows") > 1) & col("largest").isNotNull(),
    )
    is_probe = is_non_reference & (max_match_size >= col("smallest"))
    is_target = (size <= col("largest")) & (is_probe | ~is_non_reference)
    return (
        with_size_bounds.filter(is_probe | is_target)
        .groupBy("block", "doc_id")
        .agg(
            (F.max(size) + ROW_ENTRIES).alias("entries"),
            bool_or(is_probe).alias("seeks"),
            bool_or(is_target).alias("is_sought"),
        )
        .checkpoint()
    )


def _tile_candidates(candidates: DataFrame, tile_entries: int) -> DataFrame:
    """Assign tiles so ``_multiply_tiles`` compares every probe row (``seeks``) with every target row (``is_sought``).

    The side with fewer entries goes into the leading tiles, which are paired with all tiles, so the cost is at most
    twice the product of the two sides. A block that fits into one tile is not split.
    """
    is_probe = col("seeks")
    is_target = col("is_sought")
    entries = col("entries")
    probe_entries, target_entries = (
        F.sum(when(side, entries).otherwise(0)) for side in (is_probe, is_target)
    )
    n_leading = col("leading")
    n_trailing = col("trailing")
    total = F.sum(entries)
    trailing_entries = when(
        total > tile_entries, total - least(probe_entries, target_entries)
    ).otherwise(0)
    with_block_stats = with_group_aggregates(
        candidates,
        "block",
        ["doc_id"],
        (probe_entries <= target_entries).alias("seekers_lead"),
        ceil(least(probe_entries, target_entries) / tile_entries).alias("leading"),
        ceil(trailing_entries / tile_entries).alias("trailing"),
        having=n_leading > 0,
    )
    is_leading = (n_trailing == 0) | when(col("seekers_lead"), is_probe).otherwise(
        is_target
    )
    return with_block_stats.select(
        "block",
        "doc_id",
        when(is_leading, _hash_to_tile(n_leading))
        .otherwise(n_leading + _hash_to_tile(n_trailing))
        .alias("tile"),
        sequence(
            lit(0), when(is_leading, n_leading + n_trailing).otherwise(n_leading) - 1
        ).alias("partners"),
    )


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return the edges of the similarity graph as ``a, b, same_set``, with ``a < b``.

    Documents with identical shingle sets are represented by their smallest id, and each duplicate is paired once
    with that representative and flagged ``same_set``. All matching pairs of representatives are returned, so unlike
    ``jaccard_components``, the output is quadratic in the size of a near-duplicate cluster. Edge cases are handled
    as in ``jaccard_components``.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with working_folder(docs.sparkSession, "jaccard") as scratch_dir:
        _, duplicate_edges, members, texts = _build_candidate_blocks(
            docs, scratch_dir, shingle_words, exact_threshold
        )
        tiled = _split_into_tiles(members, tile_entries).withColumn(
            "partners", sequence(lit(0), col("tiles") - 1)
        )
        edges = _multiply_tiles(
            tiled, texts, shingle_words, exact_threshold, spanning=False
        )
        all_edges = edges.withColumn("same_set", lit(False)).unionByName(
            duplicate_edges.withColumn("same_set", lit(True))
        )
        return all_edges.distinct().checkpoint()


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row, labelling each connected component by its smallest id.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents match if their shingle sets have a
    Jaccard similarity of at least ``threshold``, checked with integer arithmetic. Null or blank texts have no
    shingles and no matches. Rows with a null id have no matches and a null component. Duplicate rows are all
    returned; each id is assumed to identify one text, and rows with the same id get the same component. Other
    columns are ignored, and empty input returns no rows.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with working_folder(docs.sparkSession, "jaccard") as scratch_dir:
        sizes, duplicate_edges, members, texts = _build_candidate_blocks(
            docs, scratch_dir, shingle_words, exact_threshold
        )

        # First pass: compare each block's tiles along the edges of a tree. This covers all pairs in a small block,
        # and connects nearly all of a large near-duplicate cluster in linear time.
        tiled = _split_into_tiles(members, tile_entries).checkpoint()
        tree_tiles = tiled.withColumn(
            "partners", _neighbours_in_tree(col("tile"), col("tiles"))
        )
        edges = _multiply_tiles(
            tree_tiles, texts, shingle_words, exact_threshold, spanning=True
        )
        components = connected_components(edges.unionByName(duplicate_edges)).toDF(
            "doc_id", "component_id"
        )

        # Rows that are already connected need no comparison, so only multi-component blocks need a second pass.
        large_block_members = (
            tiled.filter(col("tiles") > 1)
            .join(components, "doc_id", "left")
            .select(
                "block",
                "doc_id",
                coalesce("component_id", "doc_id").alias("component_id"),
            )
        )
        multi_component_blocks = (
            large_block_members.groupBy("block", "component_id")
            .count()
            .groupBy("block")
            .agg(
                F.max(struct("count", "component_id")).alias("main"),
                count("*").alias("components"),
            )
            .filter(col("components") > 1)
        )
        unresolved_docs = (
            salted_lookup(
                large_block_members,
                multi_component_blocks,
                ["block"],
                ["doc_id"],
                "inner",
            )
            .groupBy("doc_id", "component_id")
            .agg(
                bool_or(col("component_id") == col("main.component_id")).alias(
                    "is_main"
                )
            )
            .checkpoint()
        )
        if unresolved_docs.count():
            prefix_index = _build_prefix_index(
                unresolved_docs.join(texts, "doc_id"),
                scratch_dir,
                shingle_words,
                exact_threshold,
            )
            candidates = _find_cross_component_candidates(prefix_index)
            if candidates.count():
                retiled = _tile_candidates(candidates, tile_entries)
                edges = _multiply_tiles(
                    retiled, texts, shingle_words, exact_threshold, spanning=True
                )
                components = connected_components(edges.union(components)).toDF(
                    "doc_id", "component_id"
                )

        return (
            sizes.join(components, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
            )
            .checkpoint()
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` cluster, with all columns unchanged.

    If that id is duplicated, one row is kept per distinct text. Rows with a null id belong to no cluster and
    are all kept.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    representative_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    deduplicated = docs.join(representative_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and a similarity of at least 0.9."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard_components(docs, shingle_words=3, threshold=0.9)
