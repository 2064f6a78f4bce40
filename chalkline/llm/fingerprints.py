"""64-bit SimHash fingerprints and near-duplicate search, using only DataFrame operations.

Fingerprinting follows Charikar ("Similarity estimation techniques from rounding algorithms"). The search with
permuted block tables follows Manku, Jain and Das Sarma ("Detecting near-duplicates for web crawling").
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from chalkline.llm.expressions import constant_array, bucket_index
from chalkline.scratch import ensure_checkpoint_dir

BITS = 64

# Terms are weighted by length, capped at this value. Long words tend to be rare, so length approximates
# inverse document frequency while keeping each fingerprint independent of the rest of the corpus.
MAX_TERM_WEIGHT = 10


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute the SimHash ``fingerprint`` (a long) of the full ``text``, with one row per value of ``keys``.

    Terms are the distinct lowercased runs of letters and digits. A fingerprint bit is set if the terms whose
    hash has that bit set make up more than half of the total weight; a tie leaves it unset. Null text, or text
    with no terms, yields 0. Rows with the same keys, including null keys, are aggregated together, so a repeated
    row yields the same fingerprint. Other columns are ignored, and empty input returns no rows.
    """
    words = split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    terms = docs.select(*keys, explode(array_distinct(words)).alias("_term")).select(
        *keys,
        xxhash64("_term").alias("_hash"),
        least(length("_term"), lit(MAX_TERM_WEIGHT)).alias("_weight"),
    )

    # Each sum packs the counters for bits n and n + 32 into the two halves of a long. Neither half can overflow,
    # since a text's total weight is at most its length. Terms are partially aggregated before the shuffle.
    bit_pair_mask = 1 << 32 | 1
    sums = [
        F.sum(
            shiftrightunsigned("_hash", bit).bitwiseAND(bit_pair_mask) * col("_weight")
        )
        for bit in range(32)
    ]
    votes = terms.groupBy(*keys).agg(
        array(*reversed(sums)).alias("_for"), F.sum("_weight").alias("_all")
    )

    def append_bits(fingerprint: Column, counts: Column) -> Column:
        high = (shiftrightunsigned(counts, 32) * 2 > col("_all")).cast("bigint")
        low = (counts.bitwiseAND(0xFFFFFFFF) * 2 > col("_all")).cast("bigint")
        return shiftleft(fingerprint, 1).bitwiseOR(shiftleft(high, 32)).bitwiseOR(low)

    return votes.select(
        *keys,
        aggregate("_for", lit(0).cast("bigint"), append_bits).alias("fingerprint"),
    )


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Return ``fingerprint, neighbours``, listing all other fingerprints within Hamming distance ``radius``.

    The bits are split into ``n_blocks`` blocks. Neighbours differ in at most ``radius`` blocks, so one hash
    table is built per combination of matching blocks, and only fingerprints in the same bucket are compared.
    Masking those blocks gives the same grouping as permuting them to the front. More blocks mean more tables
    with smaller buckets; the defaults give 20 tables with keys of about 32 bits.

    Fingerprints are deduplicated and nulls are dropped. To handle skew, each bucket is split into tiles of
    about ``tile_size`` and each pair of tiles is compared separately, which spreads a large bucket across
    tasks without missing matches. A fingerprint's neighbours may span several rows, but each neighbour appears
    exactly once. Fingerprints with no neighbours are omitted.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError("there must be more blocks than the radius, and at most 64")
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    unsigned_masks = [
        sum(combination) for combination in combinations(block_masks, n_blocks - radius)
    ]
    masks = constant_array([mask - (mask >> 63 << 64) for mask in unsigned_masks])

    fingerprint = col("fingerprint")
    entries = (
        fingerprints.select(fingerprint)
        .dropna()
        .distinct()
        .withColumn("mask", explode(masks))
        .withColumn("bucket", fingerprint.bitwiseAND(col("mask")))
    )
    candidate_buckets = (
        entries.groupBy("mask", "bucket")
        .count()
        .filter(col("count") > 1)
        .select("mask", "bucket", ceil(col("count") / tile_size).alias("tiles"))
    )
    tiles = (
        entries.join(candidate_buckets.hint("rebalance"), ["mask", "bucket"])
        .withColumn("tile", pmod(xxhash64(fingerprint), "tiles"))
        .repartition("mask", "bucket", "tile")
        .groupBy("mask", "bucket", "tile", "tiles")
        .agg(collect_list(fingerprint).alias("members"))
        .select(
            "mask",
            "bucket",
            "tile",
            explode(sequence(lit(0), col("tiles") - 1)).alias("rival"),
            "members",
        )
    )

    def is_neighbour(candidate: Column) -> Column:
        # A pair can collide in several tables. Emit it only from the first to avoid duplicates.
        diff_bits = fingerprint.bitwiseXOR(candidate)
        first_mask = get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return (
            (bit_count(diff_bits) <= radius)
            & (diff_bits != 0)
            & (first_mask == col("mask"))
        )

    return (
        tiles.join(
            tiles.toDF("mask", "bucket", "rival", "tile", "others"),
            ["mask", "bucket", "tile", "rival"],
        )
        .select("mask", "others", explode("members").alias("fingerprint"))
        .select(fingerprint, F.filter("others", is_neighbour).alias("neighbours"))
        .filter(size("neighbours") > 0)
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """Pair each document with the next by ascending id, returning ``doc_id, text, next_id, next_text``.

    The last document wraps around to the first. Null text becomes an empty string. Rows with a null id cannot
    be ordered and are dropped. Rows are deduplicated by id, keeping the text that sorts first.
    """
    docs = docs.select("doc_id", coalesce("text", lit("")).alias("text")).dropna(
        subset="doc_id"
    )
    doc_id = col("doc_id")

    # Range-partition the ids, with boundaries sampled by hash. The limit bounds driver memory;
    # fewer boundaries only make the ranges larger.
    n_ranges = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, min_id = docs.agg(count("*"), F.min(doc_id)).first()
    sample = (
        docs.select(doc_id)
        .filter(pmod(xxhash64(doc_id), lit(n_rows // n_ranges + 1)) == 0)
        .take(2 * n_ranges)
    )
    bounds = sorted({min_id, *(row.doc_id for row in sample)}) if n_rows else [0]

    # Copy each range's first document to the end of the previous range, so one shuffle co-locates every pair.
    current = struct(col("number").alias("range"), lit(False).alias("closes"))
    prev = struct(
        pmod(col("number") - 1, lit(len(bounds))).alias("range"),
        lit(True).alias("closes"),
    )
    is_boundary = doc_id == get(constant_array(bounds), col("number"))
    range_window = Window.partitionBy("range").orderBy("closes", "doc_id", "text")
    return (
        docs.withColumn("number", bucket_index(doc_id, bounds) - 1)
        .select(
            "doc_id",
            "text",
            inline(when(is_boundary, array(current, prev)).otherwise(array(current))),
        )
        .withColumn(
            "repeats",
            lag(doc_id).over(range_window).eqNullSafe(doc_id) & ~col("closes"),
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "next_id": lead(doc_id).over(range_window),
                "next_text": lead("text").over(range_window),
            }
        )
        .filter(~col("closes"))
        .select("doc_id", "text", "next_id", "next_text")
    )


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, with metrics for tuning the search radius on this corpus.

    Each text is edited by replacing its second half with the start of the next document. ``near_edited`` and
    ``near_next`` are the fractions of fingerprint bits that match those of the edited text and of the next,
    unrelated document. ``n_neighbours`` counts the other fingerprints in the corpus within Hamming distance 3.
    """
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    n_chars = length("text")
    half_length = shiftright(n_chars, 1)
    versions = (
        with_next_document(docs)
        .withColumn(
            "edited",
            concat(left("text", n_chars - half_length), left("next_text", half_length)),
        )
        .withColumns(
            {"n_chars": n_chars.cast("bigint"), "digest": unhex(sha2("edited", 256))}
        )
        .unpivot(
            ["doc_id", "next_id", "n_chars", "digest"],
            ["text", "edited"],
            "version",
            "text",
        )
    )
    fingerprints = simhash(
        versions, ["doc_id", "next_id", "n_chars", "digest", "version"]
    ).checkpoint()

    originals = fingerprints.filter(col("version") == "text")
    edits = fingerprints.filter(col("version") == "edited").select(
        "doc_id", col("fingerprint").alias("of_edited")
    )
    next_docs = originals.select(
        col("doc_id").alias("next_id"), col("fingerprint").alias("of_next")
    )
    neighbour_counts = (
        find_near_fingerprints(originals)
        .groupBy("fingerprint")
        .agg(F.sum(size("neighbours")).alias("neighbours"))
    )

    def to_hex(col_name: str) -> Column:
        return lower(lpad(F.hex(col_name), BITS // 4, "0"))

    def hamming_similarity(col_name: str) -> Column:
        return 1 - bit_count(col("fingerprint").bitwiseXOR(col(col_name))) / BITS

    return (
        originals.join(edits, "doc_id")
        .join(next_docs, "next_id")
        .join(neighbour_counts.hint("rebalance"), "fingerprint", "left")
        .select(
            "doc_id",
            "n_chars",
            lower(F.hex("digest")).alias("edited_sha256"),
            to_hex("fingerprint").alias("fingerprint"),
            to_hex("of_edited").alias("edited_fingerprint"),
            hamming_similarity("of_edited").alias("near_edited"),
            hamming_similarity("of_next").alias("near_next"),
            coalesce("neighbours", lit(0)).alias("n_neighbours"),
        )
    )
