"""Cluster near duplicates using MinHash LSH with tensored banding and exact verification of candidate pairs.

1. Documents with identical shingle sets collapse into one vertex, so a group of copies costs the same as one text.
2. Vertices that share an LSH table key form a bucket, whose smallest vertex is the pivot. Buckets with the same pivot
   mostly overlap, so they are merged into its neighbourhood. Each neighbour is compared with the pivot.
3. This connects most of a neighbourhood. Vertices outside its largest component (stragglers) are then compared with
   the rest.

No edge within a bucket is lost, and no pairs are generated for vertices that are already connected. Large
neighbourhoods are split into tiles and never truncated.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from eventlens.llm import arrays, minhash
from eventlens.llm.components import connected_components
from eventlens.llm.frames import (
    DOCUMENT_KEY_TYPE,
    join_documents,
    select_keyed_texts,
    unpack_documents,
)
from eventlens.llm.minhash import SimilarityConfig
from eventlens.operators.joins import join_summary
from eventlens.session import materialize
from eventlens.sources.folders import MaterializeFn, scratch_tables

# Target number of shingles per tile. Each vertex adds a fixed overhead, which bounds the tile size for short texts.
TILE_SHINGLES = 200_000
_VERTEX_SHINGLES = 200

_TILE_KEYS = ("pivot", "tile_a", "tile_b")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id in a connected
    component of near duplicates, and the document with that id is ``kept``. A text that is null or has no words is
    never matched. Neither is a row with a null id, which has a null component and is kept. Rows that share an id are
    each evaluated on their own text.
    """
    return _cluster_documents(docs, similarity).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, unmodified and deduplicated by id and text."""
    duplicate_keys = (
        _cluster_documents(docs, similarity).where("NOT kept").select("doc")
    )
    return unpack_documents(
        join_documents(docs, duplicate_keys, "left_anti").dropDuplicates(["doc"])
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        signatures = store(
            _compute_signatures(texts, similarity).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        vertices = store(
            signatures.where(col("digest").isNotNull())
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("row").alias("vertex"),
                F.min("doc").alias("doc"),
                any_value("halves").alias("halves"),
            )
        )
        components = _find_similar_components(vertices, texts, similarity, store)
        clustered = _with_component(
            vertices.select("vertex", "digest", "doc.doc_id"), components
        )
        min_doc_ids = clustered.groupBy("component").agg(
            F.min("doc_id").alias("first_id")
        )
        assignments = signatures.join(
            join_summary(clustered, min_doc_ids, "component").select(
                "digest", "first_id"
            ),
            "digest",
            "left",
        )
        assignments = assignments.select(
            "doc",
            "n_shingles",
            coalesce("first_id", "doc.doc_id").alias("component_id"),
        )
        return materialize(
            assignments.withColumn(
                "kept", col("component_id").eqNullSafe(col("doc.doc_id"))
            )
        )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, half keys and shingle set ``digest`` (null if it cannot be matched)."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_batches(batches, max_bytes=arrays.CHUNK_BYTES // 2):
            sets = minhash.shingle_sets(chunk["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "halves": minhash.compute_half_keys(sets, similarity),
                }
            )

    signatures = texts.mapInArrow(
        compute_batch_signatures,
        f"doc {DOCUMENT_KEY_TYPE}, n_shingles BIGINT, digest BINARY, halves ARRAY<BIGINT>",
    )
    return signatures.withColumn(
        "digest", when(expr("n_shingles > 0 AND doc.doc_id IS NOT NULL"), col("digest"))
    )


def _find_similar_components(
    vertices: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: MaterializeFn,
) -> DataFrame:
    members = store(_build_neighbourhoods(store(_find_shared_half_keys(vertices))))
    candidates = vertices.join(members, "vertex", "left_semi").select("vertex", "doc")
    texts = store(
        texts.join(candidates, "doc").dropDuplicates(["doc"]).select("vertex", "text")
    )

    components = connected_components(
        store(_verify_candidate_pairs(_build_pivot_pairs(members), texts, similarity)),
        store,
    )
    unresolved = store(_find_unresolved_members(members, components))
    new_edges = store(
        _verify_candidate_pairs(
            _build_cross_component_pairs(unresolved, texts, similarity),
            texts,
            similarity,
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.toDF("a", "b").union(new_edges), store)
    )


def _find_shared_half_keys(vertices: DataFrame) -> DataFrame:
    """Return each vertex's shared half keys, by collection. Unique half keys would only yield singleton buckets."""
    half_keys = vertices.select(
        "vertex", "n_shingles", size("halves").alias("slots"), posexplode("halves")
    )
    half_keys = half_keys.select(
        "vertex",
        "n_shingles",
        expr("2 * pos < slots AS in_first"),
        col("col").alias("half"),
    )
    shared_keys = half_keys.groupBy("half").count().where("count > 1")
    return (
        join_summary(half_keys, shared_keys, "half", how="left_semi")
        .groupBy("vertex", "n_shingles")
        .agg(
            collect_list(when(col("in_first"), col("half"))).alias("firsts"),
            collect_list(when(~col("in_first"), col("half"))).alias("seconds"),
        )
    )


def _build_neighbourhoods(half_keys: DataFrame) -> DataFrame:
    """Return the distinct vertices across each pivot's buckets, including the pivot itself."""
    weight = (col("n_shingles") + _VERTEX_SHINGLES).alias("weight")
    keyed = half_keys.select(
        "vertex",
        weight,
        explode("firsts").alias("first"),
        explode("seconds").alias("second"),
    )
    keyed = keyed.select(
        "vertex", "weight", xxhash64("first", "second").alias("bucket")
    )
    buckets = keyed.groupBy("bucket").agg(
        count("*").alias("size"), F.min("vertex").alias("pivot")
    )
    return (
        join_summary(keyed, buckets.where("size > 1"), "bucket")
        .select("pivot", "vertex", "weight")
        .distinct()
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    # Small tiles are cheap here because only the pivot is replicated across them.
    tile_counts = members.groupBy("pivot").agg(
        _num_tiles(4 * F.sum("weight")).alias("tiles")
    )
    return join_summary(members.where("vertex <> pivot"), tile_counts, "pivot").select(
        "pivot",
        lit(0).alias("tile_a"),
        _assign_tile("tiles").alias("tile_b"),
        _edge_endpoint("pivot", "pivot").alias("a"),
        _edge_endpoint("vertex", "vertex").alias("b"),
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that still span multiple components.

    Pivots are excluded because they have already been compared with every neighbour.
    """
    neighbours = _with_component(members.where("vertex <> pivot"), components)
    component_weights = neighbours.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    pivot_stats = component_weights.groupBy("pivot").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        _num_tiles(F.sum("weight")).alias("tiles"),
        _num_tiles(F.sum("weight") - F.max("weight")).alias("straggler_tiles"),
    )
    return join_summary(neighbours, pivot_stats.where("straggler_tiles > 0"), "pivot")


def _build_cross_component_pairs(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build pairs across a neighbourhood's components, pruning those ruled out by set size or parity bits."""

    def compute_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_batches(batches):
            bits = minhash.compute_parity_bits(
                minhash.shingle_sets(chunk["text"], similarity.shingle_words)
            )
            yield pa.record_batch({"vertex": chunk["vertex"], "bits": bits})

    bitmaps = texts.join(unresolved, "vertex", "left_semi").mapInArrow(
        compute_bitmaps, "vertex BIGINT, bits ARRAY<BIGINT>"
    )
    members = unresolved.join(bitmaps, "vertex")

    def build_join_side(
        df: DataFrame, side: str, other_side: str, tiles_col: str, other_tiles_col: str
    ) -> DataFrame:
        return df.select(
            "pivot",
            _assign_tile(tiles_col).alias(f"tile_{side}"),
            explode(sequence(lit(0), col(other_tiles_col) - 1)).alias(
                f"tile_{other_side}"
            ),
            _edge_endpoint("vertex", "component").alias(side),
            (col("weight") - _VERTEX_SHINGLES).alias(f"size_{side}"),
            col("bits").alias(f"bits_{side}"),
            # Rank the largest component last so that each pair is generated once, from the straggler side.
            expr(f"IF(component = largest, {2**63 - 1}, component)").alias(
                f"rank_{side}"
            ),
        )

    stragglers = build_join_side(
        members.where("component <> largest"), "a", "b", "straggler_tiles", "tiles"
    )
    pairs = stragglers.join(
        build_join_side(members, "b", "a", "tiles", "straggler_tiles"), list(_TILE_KEYS)
    )
    hamming_distance = sum(
        expr(f"bit_count(bits_a[{word}] ^ bits_b[{word}])")
        for word in range(minhash.PARITY_WORDS)
    )
    min_difference = greatest(hamming_distance, expr("abs(size_a - size_b)"))
    total_size = expr("size_a + size_b")
    is_candidate = (100 + similarity.percent) * min_difference <= (
        100 - similarity.percent
    ) * total_size
    return pairs.where(expr("rank_a < rank_b") & is_candidate).select(
        *_TILE_KEYS, "a", "b"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between components to connect all pairs that pass the exact Jaccard check.

    Each text is shuffled once per tile in which it has pairs, regardless of the number of pairs.
    """
    pairs = pairs.groupBy("a", "b").agg(F.min(struct(*_TILE_KEYS)).alias("tile"))
    endpoints = array(
        col("a").withField("partner", col("b.vertex")),
        col("b").withField("partner", lit(None)),
    )
    endpoints = pairs.select("tile.*", inline(endpoints))
    tiles = endpoints.groupBy(*_TILE_KEYS, "vertex", "component").agg(
        collect_list("partner").alias("partners")
    )
    texts_by_tile = tiles.join(texts, "vertex").groupBy(*_TILE_KEYS)
    return texts_by_tile.applyInArrow(
        lambda tile: _find_spanning_edges(tile, similarity), "a BIGINT, b BIGINT"
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    vertices = tile["vertex"].to_pylist()
    shingles_by_vertex = dict(
        zip(
            vertices,
            minhash.shingle_sets(
                tile["text"].combine_chunks(), similarity.shingle_words
            ),
        )
    )
    component_by_vertex = dict(zip(vertices, tile["component"].to_pylist()))
    parent = {label: label for label in component_by_vertex.values()}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    for vertex, candidates in zip(vertices, tile["partners"]):
        for candidate in candidates.as_py():
            low, high = sorted(
                (
                    find_root(component_by_vertex[vertex]),
                    find_root(component_by_vertex[candidate]),
                )
            )
            if low != high and similarity.links(
                shingles_by_vertex[vertex], shingles_by_vertex[candidate]
            ):
                parent[high] = low
    merged_labels = [label for label in parent if find_root(label) != label]
    return pa.table(
        {
            "a": pa.array(merged_labels, pa.int64()),
            "b": pa.array(map(find_root, merged_labels), pa.int64()),
        }
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "vertex", "left").withColumn(
        "component", coalesce("component", "vertex")
    )


def _edge_endpoint(vertex_col: str, component_col: str) -> Column:
    return struct(
        col(vertex_col).alias("vertex"), col(component_col).alias("component")
    )


def _num_tiles(weight: Column) -> Column:
    return ceil(weight / TILE_SHINGLES)


def _assign_tile(tiles_col: str) -> Column:
    return pmod(xxhash64("vertex"), col(tiles_col))
