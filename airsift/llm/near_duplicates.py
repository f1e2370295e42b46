"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are deduplicated first. Remaining documents that share a band are linked in three
steps:

1. Compare each bucket member with the one that has the smallest id. This resolves a bucket of near duplicates in
   linear time.
2. In buckets that still span several components, use signatures to select members that may match another component.
3. Compare those candidates on their full shingle sets, and emit only the edges needed to merge their components.

Steps 2 and 3 split buckets into tiles of bounded size and compare within each tile, so buckets are never capped, no
bucket has to fit in one task, and pairs are never materialized as rows. Pairs in which both documents have too many
exclusive shingles are skipped, which avoids quadratic time on buckets of pages generated from the same template.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from airsift.functions import aliased_columns
from airsift.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    segment_ids,
    pack_sequences,
    slices_by_size,
    concat_ranges,
    unpack_sequences,
)
from airsift.llm.frames import (
    arrow_schema,
    select_id_and_text,
    apply_text_udf,
    stored,
    workspace,
)
from airsift.llm.superminhash import hash_shingle_sets, compute_signatures
from airsift.llm.union_find import find_roots
from airsift.operators.skew import first_per_key, bloom_filter_by_keys

_COMPARISON_BATCH_BYTES = 8 << 20
_SHINGLES_PER_BATCH = 4096
_PRUNING_MARGIN_STDDEVS = 5.5
_MEMBER_SCHEMA = "bucket long, doc_id long, component_id long, size long, own long"
_TILE_KEYS = ("bucket", "row", "column")

# A bucket id is a hash of the band's slots, with the band index in the low bits.
_BAND_BITS = 12

# A member's weight increases by one per this many shingles, so tiles of long documents have fewer members.
_SHINGLES_PER_TILE_MEMBER = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A pair with similarity s shares no band with probability (1 - s ** band_slots) ** bands. With
    the defaults, that is 3e-6 at the threshold and 2e-9 at 0.85. ``tile_members`` bounds task memory and does not
    affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_slots: int = 6
    tile_members: int = 500

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def links(
        self, intersection_size: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    @property
    def least_agreement(self) -> float:
        """Minimum matching signature slots for a pair. This cutoff has a lower false negative rate than banding."""
        threshold = self.percent / 100
        return self.slots * threshold - _PRUNING_MARGIN_STDDEVS * sqrt(
            self.slots * threshold * (1 - threshold)
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Text that is null or has no words has no shingles and no edges. Long text is never truncated. Rows with the same id
    belong to one component, which includes the edges of all their texts. Rows with a null id are never linked: they
    get a null component and are kept. Empty input returns no rows, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    with workspace(docs.sparkSession) as store_result:
        sketch_col = apply_text_udf(
            partial(_compute_sketches, similarity=similarity),
            "size long, digest binary, signature binary",
        )
        sketches = stored(
            texts.select("doc_id", sketch_col.alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
        exact_duplicates = stored(_find_identical_sets(valid_sketches))
        distinct_sketches = valid_sketches.join(
            exact_duplicates, ["doc_id", "digest"], "anti"
        )

        members = stored(_find_candidate_buckets(distinct_sketches, similarity))
        shingles_col = apply_text_udf(
            partial(_compute_shingles, similarity=similarity), "shingles array<long>"
        ).shingles
        shingle_sets = stored(
            _filter_to_members(texts, members).select(
                "doc_id", shingles_col.alias("shingles")
            )
        )

        candidate_pairs = members.filter("doc_id != first").select("doc_id", "first")
        roots = find_roots(
            _verify_pairs(candidate_pairs, shingle_sets, similarity).union(
                exact_duplicates.select("doc_id", "first")
            )
        )
        edges = stored(
            _find_cross_component_edges(
                _with_component(members.drop("first"), roots),
                valid_sketches,
                shingle_sets,
                similarity,
            )
        )
        roots = roots if edges.isEmpty() else find_roots(roots.union(edges))

        components = _with_component(
            sketches.selectExpr("doc_id", "size AS n_shingles"), roots
        )
        return store_result(
            components.selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by text. All columns are preserved.

    Rows with a null id are always kept. Only rows that may have a duplicate id are ranked, and each input partition
    emits one row per id, so a hot key cannot skew a task.
    """
    components = group_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    ids_to_dedupe = stored(
        components.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    repeated_ids = ids_to_dedupe.filter("kept")
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    first_rows = first_per_key(
        bloom_filter_by_keys(rows, repeated_ids, ["doc_id"]),
        ["doc_id"],
        "row.text, xxhash64(string(row))",
    )
    return (
        rows.join(ids_to_dedupe, "doc_id", "anti")
        .union(first_rows.join(repeated_ids, "doc_id", "semi"))
        .select("row.*")
    )


def _compute_sketches(
    texts: pa.Array, similarity: SimilarityConfig
) -> dict[str, object]:
    """Compute the size, digest and signature of each text's shingle set.

    Only the low byte of each slot is kept (b-bit minwise hashing, Li and König, 2010). Collisions can add candidates
    but never remove any.
    """
    shingle_hashes, offsets = hash_shingle_sets(texts, similarity.shingle_words)
    low_bytes = compute_signatures(shingle_hashes, offsets, similarity.slots).astype(
        np.uint8
    )
    return {
        "size": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(shingle_hashes, offsets[1:-1])
        ],
        "signature": pack_sequences(
            low_bytes.reshape(-1), np.arange(len(offsets)) * similarity.slots
        ),
    }


def _compute_shingles(
    texts: pa.Array, similarity: SimilarityConfig
) -> dict[str, object]:
    shingle_hashes, offsets = hash_shingle_sets(texts, similarity.shingle_words)
    return {
        "shingles": pa.ListArray.from_arrays(offsets, shingle_hashes.view(np.int64))
    }


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    duplicates = sketches.join(stored(groups.filter("rows > 1")), "digest").filter(
        "doc_id != first"
    )
    return duplicates.select("doc_id", "digest", "first")


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of LSH buckets with more than one id, with each bucket's smallest id as ``first``."""
    band_width = similarity.band_slots
    buckets_sql = ", ".join(
        f"shiftleft(xxhash64(substr(signature, {1 + band * band_width}, {band_width})), {_BAND_BITS}) | {band}"
        for band in range(similarity.bands)
    )
    members = sketches.selectExpr("doc_id", f"explode(array({buckets_sql})) AS bucket")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return members.join(
        stored(buckets.filter("first < last").drop("last")).hint("shuffle_hash"),
        "bucket",
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    doc_ids = members.select("doc_id").distinct()
    return bloom_filter_by_keys(df, doc_ids, ["doc_id"]).join(
        doc_ids.hint("shuffle_hash"), "doc_id", "semi"
    )


def _find_cross_component_edges(
    members: DataFrame,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between components that share a bucket (steps 2 and 3 in the module docstring)."""
    buckets = members.groupBy("bucket").agg(
        expr("min(component_id) < max(component_id) AS mixed")
    )
    members = stored(members.join(stored(buckets.filter("mixed")), "bucket", "semi"))
    members_with_counts = members.join(
        stored(_count_exclusive_shingles(_filter_to_members(shingle_sets, members))),
        "doc_id",
    )
    filter_fn = partial(_filter_candidate_members, similarity=similarity)
    tiles = _build_tiles(
        members_with_counts, sketches.select("doc_id", "signature"), similarity
    )
    candidates = stored(tiles.mapInArrow(filter_fn, _MEMBER_SCHEMA).distinct())
    tiles = _build_tiles(
        candidates,
        bloom_filter_by_keys(shingle_sets, candidates, ["doc_id"]),
        similarity,
    )
    return tiles.mapInArrow(
        partial(_link_tiles, similarity=similarity), "node long, root long"
    )


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the number of its shingles that occur in no other set (``own``)."""
    set_keys = ["doc_id", "size", "version"]
    keyed_sets = shingle_sets.selectExpr(
        "doc_id",
        "bigint(size(shingles)) AS size",
        "hash(shingles) AS version",
        "shingles",
    )
    by_shingle = keyed_sets.select(
        *set_keys, explode("shingles").alias("shingle")
    ).groupBy("shingle")
    exclusive_shingles = by_shingle.agg(
        *aliased_columns(uses="count(*)", **{name: f"min({name})" for name in set_keys})
    ).filter("uses = 1")
    by_set = (
        exclusive_shingles.select(*set_keys, "uses")
        .union(keyed_sets.select(*set_keys, lit(0)))
        .groupBy(*set_keys)
    )
    return by_set.agg(F.sum("uses").alias("own")).drop("version")


def _build_tiles(
    members: DataFrame, payload: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join members with their ``payload`` and partition each bucket's comparisons into tiles.

    A tile pairs one shard of the bucket's query members (``asks`` is true) with one shard of all its members (the
    targets).

    Every cross-component edge has an endpoint outside the bucket's largest component. It also has a high-overlap
    endpoint, whose fraction of exclusive shingles is at most (1 - t) / (1 + t), because the symmetric difference of
    sets with similarity t is at most that fraction of their summed sizes. The smaller of these two subsets is used as
    the query side.
    """
    weight_sql = f"1 + size DIV {_SHINGLES_PER_TILE_MEMBER}"
    high_overlap_sql = (
        f"own * {100 + similarity.percent} <= size * {100 - similarity.percent}"
    )
    component_stats = members.groupBy("bucket", "component_id").agg(
        *aliased_columns(
            seats=f"sum({weight_sql})",
            derivatives=f"sum(IF({high_overlap_sql}, {weight_sql}, 0))",
        )
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        *aliased_columns(
            answering="sum(seats)",
            asking="least(sum(seats) - max(seats), sum(derivatives))",
            largest="IF(sum(seats) - max(seats) <= sum(derivatives), max(struct(seats, component_id)), NULL)",
        )
    )

    def assign_shards(total_weight: Column) -> tuple[Column, Column]:
        num_shards = ceil(total_weight / similarity.tile_members)
        return pmod(xxhash64("doc_id"), num_shards), sequence(
            lit(0).cast("long"), num_shards - 1
        )

    def make_tile_entry(row: Column, column: Column, is_query: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_query).alias("asks")
        )

    query_row, tile_rows = assign_shards(col("asking"))
    target_column, tile_columns = assign_shards(col("answering"))
    target_entries = transform(
        tile_rows, lambda row: make_tile_entry(row, target_column, False)
    )
    query_entries = transform(
        tile_columns, lambda column: make_tile_entry(query_row, column, True)
    )
    is_query = expr(
        f"coalesce(component_id != largest.component_id, {high_overlap_sql})"
    )
    entries = inline(
        when(is_query, concat(target_entries, query_entries)).otherwise(target_entries)
    )
    members_to_compare = members.join(
        stored(bucket_stats.filter("asking > 0")), "bucket"
    ).join(payload, "doc_id")
    tiles = members_to_compare.select(
        *arrow_schema(_MEMBER_SCHEMA).names, entries, payload.columns[-1]
    )
    return tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _filter_candidate_members(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield both members of each pair that passes the size and signature filters, in their first shared band only."""
    for entries, tile_offsets in _iter_complete_tiles(batches):
        component_ids, sizes, is_query = (
            entries[name].to_numpy() for name in ("component_id", "size", "asks")
        )
        max_overlap = sizes - entries["own"].to_numpy()
        band_ids = entries["bucket"].to_numpy() % (1 << _BAND_BITS)
        signatures = unpack_sequences(entries["signature"], np.uint8)[0].reshape(
            -1, similarity.slots
        )
        is_candidate = np.zeros_like(is_query)
        for queries, targets in _iter_candidate_pairs(
            is_query, tile_offsets, _COMPARISON_BATCH_BYTES // similarity.slots
        ):
            can_match = similarity.links(
                np.minimum(max_overlap[queries], max_overlap[targets]),
                sizes[queries] + sizes[targets],
            )
            pairs = np.stack([queries, targets])[
                :, can_match & (component_ids[queries] != component_ids[targets])
            ]
            slot_matches = signatures[pairs[0]] == signatures[pairs[1]]
            is_first_band = (
                slot_matches.reshape(-1, similarity.bands, similarity.band_slots)
                .all(2)
                .argmax(1)
                == band_ids[pairs[0]]
            )
            is_candidate[
                pairs[
                    :,
                    is_first_band
                    & (slot_matches.sum(1, np.int32) >= similarity.least_agreement),
                ]
            ] = True
        yield from entries.drop_columns(["row", "column", "asks", "signature"]).filter(
            is_candidate
        ).to_batches()


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for entries, tile_offsets in _iter_complete_tiles(batches):
        component_ids = entries["component_id"].to_numpy()
        is_query = entries["asks"].to_numpy()
        shingle_sets = entries["shingles"].combine_chunks()
        roots = component_ids.copy()
        shingles = shingle_sets.flatten().to_numpy()
        set_offsets = lengths_to_offsets(shingle_sets.value_lengths().to_numpy())
        for start, stop in pairwise(tile_offsets):
            tile = slice(start, stop)
            sizes = np.diff(set_offsets[start : stop + 1])
            intersection_sizes = _count_shared_shingles(
                shingles[set_offsets[start] : set_offsets[stop]],
                segment_ids(sizes),
                component_ids[tile],
                is_query[tile],
            )
            adjacency = similarity.links(
                intersection_sizes, sizes[is_query[tile], None] + sizes[~is_query[tile]]
            )
            _propagate_min_labels(roots[tile], is_query[tile], adjacency)
        yield pa.record_batch(
            {
                "node": component_ids[roots < component_ids],
                "root": roots[roots < component_ids],
            }
        )


def _count_shared_shingles(
    shingles: np.ndarray,
    entry_ids: np.ndarray,
    component_ids: np.ndarray,
    is_query: np.ndarray,
) -> np.ndarray:
    """Count the shingles each query shares with each target in another component, using a matrix product."""
    order = np.argsort(shingles)
    entry_ids = entry_ids[order]
    shingle_ids = np.cumsum(change_mask(shingles[order]))
    is_cross_component = np.isin(
        shingle_ids,
        shingle_ids[change_mask(component_ids[entry_ids]) & ~change_mask(shingle_ids)],
    )
    entry_ids = entry_ids[is_cross_component]
    columns = np.cumsum(change_mask(shingle_ids[is_cross_component])) - 1
    intersection_sizes = np.zeros((is_query.sum(), (~is_query).sum()), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(change_mask(columns // _SHINGLES_PER_BATCH)), len(columns)]
    ):
        incidence = np.zeros(
            (len(is_query), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[entry_ids[start:stop], columns[start:stop] - columns[start]] = 1
        intersection_sizes += (incidence[is_query] @ incidence[~is_query].T).astype(
            np.int64
        )
    return intersection_sizes


def _propagate_min_labels(
    labels: np.ndarray, is_query: np.ndarray, adjacency: np.ndarray
) -> None:
    """Update ``labels`` in place so that each entry has the minimum label in its connected component."""
    while (adjacency & (labels[is_query, None] != labels[~is_query])).any():
        min_labels = np.where(
            adjacency,
            np.minimum(labels[is_query, None], labels[~is_query]),
            labels.max(),
        )
        labels[is_query] = np.minimum(labels[is_query], min_labels.min(axis=1))
        labels[~is_query] = np.minimum(labels[~is_query], min_labels.min(axis=0))


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted entries so that no tile is split, yielding each table with its tile offsets."""
    pending_batches = []
    for batch in batches:
        entries = pa.Table.from_batches([*pending_batches, batch])
        tile_offsets = np.flatnonzero(
            change_mask(*(entries[name].to_numpy() for name in _TILE_KEYS))
        )
        pending_batches = entries.slice(tile_offsets[-1]).to_batches()
        yield entries.slice(0, tile_offsets[-1]), tile_offsets
    if pending_batches:
        yield (entries := pa.Table.from_batches(pending_batches)), np.array(
            [0, len(entries)]
        )


def _iter_candidate_pairs(
    is_query: np.ndarray, tile_offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all query-target pairs within each tile, about ``batch_size`` pairs at a time."""
    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(~is_query)
    target_offsets = np.searchsorted(targets, tile_offsets)
    tile_ids = np.searchsorted(tile_offsets, queries, "right") - 1
    target_counts = np.diff(target_offsets)[tile_ids]
    for chunk in slices_by_size(target_counts, batch_size):
        yield np.repeat(queries[chunk], target_counts[chunk]), targets[
            concat_ranges(target_offsets[tile_ids[chunk]], target_counts[chunk])
        ]


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        for pair in zip(left, right):
            combined = np.concatenate([shingles.values.to_numpy() for shingles in pair])
            combined.sort()
            results.append(
                similarity.links(
                    np.count_nonzero(combined[1:] == combined[:-1]), len(combined)
                )
            )
        return pa.array(results, pa.bool_())

    pairs = pairs.toDF("a", "b")
    right_sets = bloom_filter_by_keys(shingle_sets.toDF("b", "right"), pairs, ["b"])
    pairs_with_sets = (
        pairs.distinct().join(shingle_sets.toDF("a", "left"), "a").join(right_sets, "b")
    )
    return pairs_with_sets.filter(meets_threshold("left", "right")).select("a", "b")
