"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Each text gets a SuperMinHash signature, split into LSH bands. Texts with identical sets are
   deduplicated first, so exact copies add no further cost.
2. Texts that match in a band share a bucket, where they are compared on their full sets.
3. Union-find turns the resulting edges into groups.

Each task compares a bounded *cell* of texts and returns a spanning forest, never all pairs. The
first pass assigns each text to a single cell, with the most central text of its buckets, so a large
group of duplicates is merged in linear time. A second, exact pass resolves the buckets that still
span multiple groups.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockwright.llm.components import EDGE_SCHEMA, connected_components, union_find
from stockwright.llm.corpus import (
    document_key,
    is_broadcastable,
    unique_column_name,
    skew_safe_join,
)
from stockwright.llm.superminhash import compute_band_keys, choose_band_layout
from stockwright.llm.tiles import (
    SMALL_TILES_PER_TILE,
    all_tiles,
    build_grid_cells,
    assign_to_cells,
    assigned_tile,
    tile_count,
)
from stockwright.llm.words import (
    lengths_to_offsets,
    compute_shingle_sets,
    iter_utf8_batches,
)
from stockwright.operators.relational import prefilter_by_keys
from stockwright.sources.scratch import Materializer, materialize, working_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Allowed LSH false negative rate for a pair exactly at the threshold. The rate is far lower for
# more similar pairs.
MISS_RATE = 1e-5

# Approximate number of shingles per tile. Each text counts as at least a thousand.
TILE_SHINGLES = 600_000

_SHINGLES_PER_PRODUCT = 4096


def _minhash_sketch(shingle_words: int, bands: int, slots: int) -> Column:
    """Return the size and 128-bit digest of the text's shingle set, and its bucket per band."""

    @F.arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, band_keys = [], [], []
        for batch in iter_utf8_batches(texts):
            sets = compute_shingle_sets(batch, shingle_words)
            sizes += map(len, sets)
            digests += map(xxh3_128_digest, sets)
            band_keys.append(compute_band_keys(sets, bands, slots).ravel())
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets([bands] * len(texts)), np.concatenate(band_keys)
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, buckets], ["n_shingles", "digest", "buckets"]
        )

    return compute_sketch("text")


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of non-empty sets with Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    n_shared = np.bincount(set_ids[is_shared], minlength=len(sets))
    is_shared &= (n_shared * threshold.denominator >= sizes * threshold.numerator)[
        set_ids
    ]

    # Multiplying the set-by-shingle incidence matrix by its transpose gives the intersection sizes.
    candidates, rows = np.unique(set_ids[is_shared], return_inverse=True)
    vocab, columns = np.unique(shingle_ids[is_shared], return_inverse=True)
    overlaps = np.zeros((len(candidates), len(candidates)))
    for start in range(0, len(vocab), _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(candidates), min(_SHINGLES_PER_PRODUCT, len(vocab) - start)),
            np.float32,
        )
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    unions = sizes[candidates, None] + sizes[candidates] - overlaps
    is_similar = overlaps * threshold.denominator >= unions * threshold.numerator
    left, right = np.triu(is_similar, 1).nonzero()
    return candidates[left], candidates[right]


def _verified_links(
    cells: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    keep: Materializer,
) -> DataFrame:
    """Materialize the edges of a spanning forest over the similar pairs in each ``cell``."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        sets = [
            s
            for batch in iter_utf8_batches(cell["text"])
            for s in compute_shingle_sets(batch, shingle_words)
        ]
        left, right = find_similar_pairs(sets, threshold)
        return union_find(nodes[left], nodes[right])

    cells = keep(cells)
    cells = F.broadcast(cells) if is_broadcastable(cells) else cells
    members = texts.select("node", "text").join(cells, "node")
    return keep(members.groupBy("cell").applyInArrow(verify_cell, EDGE_SCHEMA))


def _small_tile_count() -> Column:
    return tile_count("n_shingles", TILE_SHINGLES // SMALL_TILES_PER_TILE)


def _shared_buckets(sets: DataFrame, keep: Materializer) -> DataFrame:
    """Return the members of buckets with more than one member, along with the bucket ``size``.

    Near duplicates collide in most bands, so buckets with identical members are deduplicated.
    Buckets containing only versions of one document are dropped, as those are linked anyway.
    """
    doc_hash = F.xxhash64("version.key").alias("document")
    entries = sets.select(
        "node", "n_shingles", doc_hash, F.explode("buckets").alias("bucket")
    )
    shared = keep(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = keep(
        skew_safe_join(
            prefilter_by_keys(entries, shared.select("bucket")), shared, "bucket"
        )
    )
    distinct_buckets = keep(
        members.groupBy("bucket", "size")
        .agg(
            F.min("node").alias("least"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
            (F.min("document") < F.max("document")).alias("spans_documents"),
        )
        .filter("spans_documents")
        .groupBy("size", "least", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return skew_safe_join(members.drop("document"), distinct_buckets, "bucket")


def _prune_candidates(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Drop the nodes that have too many unshared shingles to reach the threshold with any other."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = [
            s
            for batch in iter_utf8_batches(texts)
            for s in compute_shingle_sets(batch, shingle_words)
        ]
        offsets = lengths_to_offsets([len(s) for s in sets])
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    n_shared = F.col("n_shingles") - F.col("count")
    below_threshold = (
        texts.select(
            "node",
            "n_shingles",
            F.explode_outer(hash_shingles("text")).alias("shingle"),
        )
        .groupBy("shingle")
        .agg(F.count("*"), F.max("node"), F.max("n_shingles"))
        .toDF("shingle", "holders", "node", "n_shingles")
        .filter(F.col("holders") == 1)
        .groupBy("node", "n_shingles")
        .count()
        .filter(
            n_shared * threshold.denominator < F.col("n_shingles") * threshold.numerator
        )
    )
    return texts.select("node").join(below_threshold, "node", "left_anti")


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups, "node", "left").withColumn(
        "group", F.coalesce("parent", "node")
    )


def _cells_by_leader(members: DataFrame, keep: Materializer) -> DataFrame:
    """Assign each text to one cell, with its leader and a few other texts that share that leader.

    The leader is the text in its buckets with the highest sum of bucket sizes. Among edited copies
    this is the original, or one close to it, which matches more copies than they match each other.
    """
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    by_bucket = members.join(centrality, "node").groupBy("bucket")
    by_bucket = keep(
        by_bucket.agg(F.max(F.struct("centrality", "node")).alias("leader"))
    )
    followers = keep(
        skew_safe_join(members, by_bucket, "bucket")
        .groupBy("node", "n_shingles")
        .agg(F.max("leader")["node"].alias("bucket"))
        .filter(F.col("node") != F.col("bucket"))
    )
    tile_counts = keep(
        followers.groupBy("bucket").agg(_small_tile_count().alias("tiles"))
    )
    leaders = assign_to_cells(
        tile_counts.withColumn("node", F.col("bucket")), all_tiles("tiles")
    )
    return assign_to_cells(
        skew_safe_join(followers, tile_counts, "bucket"), assigned_tile("tiles")
    ).union(leaders)


def _multi_group_buckets(
    members: DataFrame, groups: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the members of buckets with more than one ``group``, with the largest as ``main``."""
    grouped = _with_group(members, groups).select(
        "bucket", "node", "n_shingles", "group"
    )
    group_sizes = grouped.groupBy("bucket", "group").count().groupBy("bucket")
    main_group = F.max(F.struct("count", "group"))["group"].alias("main")
    main_groups = (
        group_sizes.agg(main_group, F.count("*").alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    return skew_safe_join(grouped, keep(main_groups), "bucket")


def _count_minority_tiles(unresolved: DataFrame, count_expr: Column) -> DataFrame:
    """Count, per ``main`` group, the ``tiles`` needed for the other texts in its buckets."""
    minority = (
        unresolved.filter("group != main")
        .select("main", "node", "n_shingles")
        .distinct()
    )
    return minority.groupBy("main").agg(count_expr.alias("tiles"))


def _minority_cells(unresolved: DataFrame, keep: Materializer) -> DataFrame:
    """Build cells that compare each text outside a bucket's main group with all bucket members.

    The minority texts of each main group are hashed into tile-sized batches (``party``). A member
    is compared with a batch only once, regardless of how many bands they collide in.
    """
    batch_id = F.xxhash64("main", F.pmod(F.xxhash64("node"), "tiles"))
    tile_counts = keep(
        _count_minority_tiles(unresolved, tile_count("n_shingles", TILE_SHINGLES))
    )
    minority = skew_safe_join(unresolved.filter("group != main"), tile_counts, "main")
    minority = keep(minority.withColumn("party", batch_id))
    candidates = skew_safe_join(
        unresolved, keep(minority.select("bucket", "party").distinct()), "bucket"
    )
    probes, members = (
        keep(
            side.select(F.col("party").alias("bucket"), "node", "n_shingles").distinct()
        )
        for side in (minority, candidates)
    )
    return build_grid_cells(
        probes, members, "n_shingles", TILE_SHINGLES, keep
    ).distinct()


def _cluster_shingle_sets(
    texts: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    keep: Materializer,
) -> DataFrame:
    """Return the connected components of the distinct shingle sets, as ``node`` and ``parent``."""
    members = keep(_shared_buckets(sets, keep))
    candidates = keep(
        sets.join(members, "node", "left_semi").select("node", "n_shingles", "version")
    )
    texts = prefilter_by_keys(texts, candidates.select("version")).dropDuplicates(
        ["version"]
    )
    texts = keep(texts.join(candidates, "version").select("node", "n_shingles", "text"))

    edges = _verified_links(
        _cells_by_leader(members, keep), texts, shingle_words, threshold, keep
    )
    groups = connected_components(edges, keep)
    unresolved = keep(_multi_group_buckets(members, groups, keep))
    if unresolved.isEmpty():
        return groups

    # Texts that only share a passage also collide in buckets. Prune them by counting shingles.
    oversized = keep(
        _count_minority_tiles(unresolved, _small_tile_count()).filter(
            F.col("tiles") > 1
        )
    )
    if not oversized.isEmpty():
        to_prune = keep(skew_safe_join(unresolved, oversized, "main", "left_semi"))
        viable_nodes = _prune_candidates(
            texts.join(to_prune, "node", "left_semi"), shingle_words, threshold
        )
        retained = to_prune.join(viable_nodes, "node", "left_semi")
        unresolved = keep(
            skew_safe_join(unresolved, oversized, "main", "left_anti").unionByName(
                retained
            )
        )
    cells = _minority_cells(unresolved, keep)
    edges = _verified_links(cells, texts, shingle_words, threshold, keep)
    return connected_components(groups.union(edges), keep)


def _version_edges(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Return edges from the set of each alternate document version to that of the primary text."""
    primary = (
        sketches.filter("is_own").select("key", F.col("digest").alias("own")).distinct()
    )
    pairs = (
        sketches.filter("NOT is_own")
        .join(primary, "key")
        .select("digest", "own")
        .distinct()
    )
    nodes = sets.select("digest", "node")
    edges = pairs.join(nodes, "digest").join(nodes.toDF("own", "parent"), "own")
    return edges.select("node", "parent")


def _canonical_keys_by_digest(
    sets: DataFrame, groups: DataFrame, keep: Materializer
) -> DataFrame:
    """Map the ``digest`` of each duplicated or grouped set to its canonical key, ``first``."""
    roots = (
        groups.select("parent")
        .distinct()
        .select(F.col("parent").alias("node"), "parent")
    )
    grouped = _with_group(sets, groups.union(roots)).filter(
        "parent IS NOT NULL OR copies > 1"
    )
    grouped = keep(grouped.select("digest", "node", "group", "version.key"))
    canonical_keys = keep(grouped.groupBy("group").agg(F.min("key").alias("first")))
    return skew_safe_join(grouped, canonical_keys, "group").select("digest", "first")


def _assign_canonical_keys(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the canonical key of its group, ``first``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    sketch = _minhash_sketch(shingle_words, *choose_band_layout(threshold, miss_rate))
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        document_key().alias("key"), "text", F.lit(True).alias("is_own")
    )
    if versions is not None:
        texts = texts.union(versions.select("key", "text", F.lit(False)))
    variant = F.when(~F.col("is_own"), F.xxhash64("text")).alias("variant")
    texts = texts.withColumn("version", F.struct("key", variant))

    with working_tables(docs.sparkSession) as keep:
        sketches = keep(
            texts.withColumn("sketch", sketch).select("version", "is_own", "sketch.*")
        )
        sets = keep(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "buckets")
            .agg(F.min("version").alias("version"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        sketches = sketches.select("version.key", "is_own", "n_shingles", "digest")
        groups = _cluster_shingle_sets(
            texts, sets, shingle_words, exact_threshold, keep
        )
        if versions is not None:
            edges = _version_edges(sketches, sets)
            groups = connected_components(groups.union(edges), keep)
        canonical_keys = keep(_canonical_keys_by_digest(sets, groups, keep))
        joined = skew_safe_join(
            sketches.filter("is_own"), canonical_keys, "digest", "left", spread_by="key"
        )
        canonical_key = F.coalesce("first", "key").alias("first")
        return materialize(joined.select("key", "n_shingles", canonical_key))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for each row.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text's shingle set holds the
    64-bit hashes of its distinct ``shingle_words``-word n-grams, or a single shingle if it has
    fewer words. Texts are linked if their sets have a Jaccard similarity of at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept``
    marks the rows with that id.

    Null texts and texts without words have no shingles and no edges. Duplicate rows get the same
    result, and different texts with the same id are grouped independently. Null ids sort last, so
    ``component_id`` is null only if the group has no other id. Texts are never truncated, other
    columns are not read, and empty input gives an empty result.
    """
    return _assign_canonical_keys(docs, shingle_words, threshold, miss_rate).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row, with all columns unchanged, per :func:`near_duplicate_groups` group.

    The row with the smallest id is kept. If different texts share that id, or all ids are null,
    the text hash breaks the tie. A document without words forms its own group and is kept.

    ``versions`` optionally provides alternate texts of the documents, such as those from before
    cleaning, as ``text`` and the document's ``key``. Documents are then linked if any of their
    texts are.
    """
    key_col = unique_column_name(docs, "key")
    grouped = _assign_canonical_keys(
        docs, shingle_words, threshold, MISS_RATE, versions
    )
    is_canonical = (F.col("key") == F.col("first")).alias("stays")
    counts = grouped.groupBy(F.col("key").alias(key_col), is_canonical).count()
    affected = materialize(counts.filter("NOT stays OR count > 1"))

    keyed_docs = docs.withColumn(key_col, document_key())
    duplicate_keys = affected.filter("stays").select(key_col)
    result = keyed_docs.join(affected, key_col, "left_anti")
    if not duplicate_keys.isEmpty():
        deduped = (
            prefilter_by_keys(keyed_docs, duplicate_keys)
            .join(duplicate_keys, key_col, "left_semi")
            .dropDuplicates([key_col])
        )
        result = result.unionByName(deduped)
    return result.drop(key_col)
