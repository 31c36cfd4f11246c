"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph candidate generation.

1. Compute a sketch of every document. Documents with identical shingle sets collapse to one representative.
2. Compare each bucket member with the bucket's centre, so m members produce m - 1 candidate pairs.
3. Members can be similar to each other but not to the centre. If a bucket still spans multiple connected components,
   each member outside the largest gets one more candidate: its nearest neighbour in its own tile of the bucket.
4. Search the remaining unmerged members exhaustively, so bucket sizes are never capped. Counting the shingles exclusive
   to each document prunes most of them up front. The rest are compared against all tiles, and a distance bound filters
   out nearly all of those pairs before they are materialized as rows.

Every candidate pair is verified against the full shingle sets, so there are no false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    min_by,
    struct,
    xxhash64,
)

from shoplore.llm import minhash
from shoplore.llm.batches import (
    Texts,
    lengths_to_offsets,
    flag_run_starts,
    expand_runs,
    iter_text_chunks,
    iter_chunk_slices,
    make_text_udf,
    rebatch_by_key,
)
from shoplore.llm.components import connected_components
from shoplore.llm.frames import (
    Store,
    checkpoint_result,
    row_key,
    scratch_tables,
    unique_column_name,
    with_struct_fields,
)
from shoplore.operators.kernels import to_list_array
from shoplore.runtime import task_count

Sizes = int | np.ndarray | Column

TILE_SIZE = 128

_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if the Jaccard similarity of their word shingles is at least `threshold`.

    Each of the LSH `bands` uses as many rows as possible while keeping the false-negative probability for a pair at the
    threshold at or below `miss_rate`. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    miss_rate: float = 1e-4

    @property
    def band_rows(self) -> int:
        valid_row_counts = (
            rows
            for rows in range(1, 17)
            if (1 - self.threshold**rows) ** self.bands <= self.miss_rate
        )
        return max(valid_row_counts, default=1)

    def margin(self, intersection: Sizes, union: Sizes) -> Sizes:
        """Return an integer margin, linear in both sizes, that is negative exactly when they are below the threshold."""
        threshold_ratio = Fraction(str(self.threshold))
        return (
            intersection * threshold_ratio.denominator
            - union * threshold_ratio.numerator
        )

    def holds(self, intersection: Sizes, union: Sizes) -> Sizes:
        """Return whether the intersection and union sizes meet the Jaccard threshold."""
        return self.margin(intersection, union) >= 0


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in the row's connected component of near duplicates, and the row with that id is
    kept. Text is tokenized on ASCII whitespace, with A-Z lowercased. `tile_size` limits how many members of one bucket a
    task compares at once and does not affect the result.

    Texts are never truncated. Null, empty and blank texts have no shingles and match nothing. A row with a null id also
    matches nothing and is kept with a null component. Rows that share an id are a single node in the graph. Empty input
    produces empty output, and other columns are ignored.
    """
    return _find_duplicate_groups(docs, likeness, tile_size).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all their columns, deduplicated by id and text."""
    key_col = unique_column_name(docs, "key")
    duplicate_keys = (
        _find_duplicate_groups(docs, likeness, tile_size)
        .filter("NOT kept")
        .select(col("key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig, tile_size: int
) -> DataFrame:
    docs = docs.select(row_key().alias("key"), col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            with_struct_fields(docs, _make_sketch_udf(likeness)("text")).drop("text"),
            shuffled=False,
        )
        valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
        representatives = store(
            valid_sketches.groupBy("content").agg(F.min("doc_id").alias("first"))
        )
        exact_match_edges = (
            valid_sketches.join(representatives, "content")
            .filter("doc_id != first")
            .select("doc_id", "first")
        )
        unique_sketches = valid_sketches.join(
            representatives.toDF("content", "doc_id"),
            ["content", "doc_id"],
            "left_semi",
        )

        members = store(
            _bucket_members(
                store(unique_sketches.select("doc_id", "size", "buckets")), store
            )
        )
        texts = store(
            docs.select("doc_id", "text")
            .join(members.select("doc_id").distinct(), "doc_id")
            .distinct()
        )
        size_filter = likeness.holds(
            least("size", "centre_size"), greatest("size", "centre_size")
        )
        candidate_pairs = members.filter(
            (col("doc_id") != col("centre")) & size_filter
        ).select("doc_id", "centre")
        components = connected_components(
            _confirmed(candidate_pairs, texts, likeness, store), store
        )

        parity_sketches = store(
            with_struct_fields(texts, _make_parity_udf(likeness)("text")).drop("text"),
            shuffled=False,
        )
        unmerged = store(_find_unmerged_members(members, components, store))
        candidate_pairs = _spokes(
            _build_comparison_tiles(
                unmerged, parity_sketches, tile_size, store, across=False
            ),
            likeness,
            nearest_only=True,
        )
        components = connected_components(
            _confirmed(candidate_pairs, texts, likeness, store).union(components), store
        )

        unmerged = store(
            _prune_candidates(
                store(_find_unmerged_members(unmerged, components, store)),
                texts,
                likeness,
                store,
            )
        )
        candidate_pairs = _spokes(
            _build_comparison_tiles(
                unmerged, parity_sketches, tile_size, store, across=True
            ),
            likeness,
            nearest_only=False,
        )
        edges = (
            _confirmed(candidate_pairs, texts, likeness, store)
            .union(components)
            .union(exact_match_edges)
        )
        components = connected_components(edges, store)

        joined = sketches.join(components, expr("doc_id = node AND size > 0"), "left")
        return checkpoint_result(
            joined.selectExpr(
                "key",
                "doc_id",
                "size AS n_shingles",
                "coalesce(root, doc_id) AS component_id",
                "root IS NULL AS kept",
            )
        )


def _make_sketch_udf(likeness: SimilarityConfig) -> Callable[[str], Column]:
    probes = minhash.probe_orders(likeness.bands * likeness.band_rows).astype(np.int16)

    def compute_sketches(texts: Texts) -> dict:
        shingle_sets = minhash.shingle_sets(texts, likeness.shingle_words)
        buckets = minhash.band_buckets(
            minhash.compute_signatures(shingle_sets, probes), likeness.bands
        )
        return {
            "size": shingle_sets.sizes,
            "content": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.each()
            ],
            "buckets": to_list_array(
                pa.array(buckets.ravel()), np.full(len(buckets), likeness.bands)
            ),
        }

    return make_text_udf(
        compute_sketches, "size long, content binary, buckets array<long>"
    )


def _bucket_members(sketches: DataFrame, store: Store) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, each with its bucket's `centre` (the smallest id)."""
    banded = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    centres = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"),
        min_by("size", "doc_id").alias("centre_size"),
        F.max("doc_id").alias("last"),
    )
    return banded.join(store(centres.filter("centre < last").drop("last")), "bucket")


def _confirmed(
    spokes: DataFrame, texts: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the candidate pairs in `spokes` (`doc_id`, `centre`) whose exact Jaccard similarity meets the threshold."""

    def iter_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, chunk in iter_text_chunks(column):
            yield from minhash.shingle_sets(chunk, likeness.shingle_words).each()

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        return intersection > 0 and likeness.holds(
            intersection, len(left) + len(right) - intersection
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = list(
                map(
                    is_similar,
                    iter_shingle_sets(batch["text"]),
                    iter_shingle_sets(batch["centre_text"]),
                )
            )
            yield batch.select(["doc_id", "centre"]).filter(
                pa.array(match_mask, pa.bool_())
            )

    # Join the centre texts first so that verification ends up partitioned by `doc_id` rather than by centre.
    pairs = (
        store(spokes.distinct())
        .join(texts.toDF("centre", "centre_text"), "centre")
        .join(texts, "doc_id")
    )
    return pairs.mapInArrow(verify_pairs, "doc_id long, centre long")


def _make_parity_udf(likeness: SimilarityConfig) -> Callable[[str], Column]:
    def compute_parity(texts: Texts) -> dict:
        shingle_sets = minhash.shingle_sets(texts, likeness.shingle_words)
        return {
            "size": shingle_sets.sizes,
            "parity": [
                row.tobytes() for row in minhash.compute_parity_sketches(shingle_sets)
            ],
        }

    return make_text_udf(compute_parity, "size long, parity binary")


def _find_unmerged_members(
    members: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return the members of multi-component buckets, with their `component` and whether they are `outside` the largest."""
    assignments = members.join(components, expr("doc_id = node"), "left")
    assignments = store(
        assignments.selectExpr(
            "bucket", "doc_id", "coalesce(root, doc_id) AS component"
        )
    )
    buckets = assignments.groupBy("bucket", "component").count().groupBy("bucket")
    largest_component = expr("max(struct(count, component)).component AS largest")
    split_buckets = buckets.agg(largest_component, expr("count(*) AS parts")).filter(
        "parts > 1"
    )
    return assignments.join(store(split_buckets), "bucket").selectExpr(
        *assignments.columns, "component != largest AS outside"
    )


def _prune_candidates(
    unmerged: DataFrame, texts: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Drop members whose exclusive shingles rule out any match in their bucket.

    At best, a set shares all of its non-exclusive shingles with another set. The margin of that pair is the set's own
    `room` plus the other set's `load`, and a match requires it to be non-negative in both directions. Each member is
    checked against the maximum values among the members it would be compared with.
    """
    shingle_counts = _count_exclusive_shingles(
        texts.join(unmerged.select("doc_id").distinct(), "doc_id"), likeness, store
    )
    slack = likeness.margin(col("size") - col("private"), col("private"))
    doc_bounds = shingle_counts.groupBy("doc_id").agg(
        F.max(slack), F.max(likeness.margin(0, col("size")))
    )
    member_bounds = store(
        unmerged.join(doc_bounds.toDF("doc_id", "room", "load"), "doc_id").selectExpr(
            "*", "room + load AS total"
        )
    )

    def aggregate_bounds(condition: str) -> Column:
        return struct(
            *(
                expr(f"max(if({condition}, {name}, NULL)) AS {name}")
                for name in ("room", "load", "total")
            )
        )

    bucket_bounds = store(
        member_bounds.groupBy("bucket").agg(
            aggregate_bounds("true").alias("of_all"),
            aggregate_bounds("outside").alias("of_outside"),
        )
    )
    joined = member_bounds.join(bucket_bounds, "bucket").withColumn(
        "best", expr("if(outside, of_all, of_outside)")
    )
    return joined.filter(
        "least(room + best.load, load + best.room, total + best.total) >= 0"
    ).select(unmerged.columns)


def _count_exclusive_shingles(
    texts: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each text's `doc_id`, shingle count (`size`) and number of shingles found in no other text (`private`)."""

    def extract_shingles(chunk: Texts) -> dict:
        shingle_sets = minhash.shingle_sets(chunk, likeness.shingle_words)
        return {
            "shingles": to_list_array(
                pa.array(shingle_sets.hashes.view(np.int64)), shingle_sets.sizes
            )
        }

    shingles = make_text_udf(extract_shingles, "shingles array<long>")("text")[
        "shingles"
    ].alias("shingles")
    doc_shingles = store(
        texts.select("doc_id", xxhash64("doc_id", "text").alias("holder"), shingles)
    )
    by_shingle = doc_shingles.select(
        "holder", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    exclusive_counts = (
        by_shingle.agg(expr("if(count(*) = 1, min(holder), NULL) AS holder"))
        .dropna()
        .groupBy("holder")
        .count()
    )
    joined = doc_shingles.join(exclusive_counts, "holder", "left")
    return joined.selectExpr(
        "doc_id", "bigint(size(shingles)) AS size", "zeroifnull(count) AS private"
    )


def _build_comparison_tiles(
    unmerged: DataFrame,
    parity_sketches: DataFrame,
    tile_size: int,
    store: Store,
    *,
    across: bool,
) -> DataFrame:
    """Split buckets into cells of about `tile_size` members and at most as many centres (the members flagged `outside`).

    Each centre is assigned to one cell. With `across`, it is replicated to enough cells to cover its entire bucket.
    """
    tile_counts = unmerged.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("tiles"),
        ceil(count_if("outside") / tile_size).alias("centre_tiles"),
    )
    tiled = unmerged.join(store(tile_counts.filter("centre_tiles > 0")), "bucket").join(
        parity_sketches, "doc_id"
    )
    tiled = tiled.selectExpr(
        "*",
        "pmod(xxhash64(bucket, doc_id), tiles) AS tile",
        "pmod(xxhash64(bucket, doc_id), centre_tiles) AS centre_tile",
        "explode(array_distinct(array(false, outside))) AS is_centre",
    )
    cell_expr = "xxhash64(bucket, tile)"
    if across:
        tiled = tiled.selectExpr(
            "*", "explode(sequence(0, if(is_centre, tiles, centre_tiles) - 1)) AS met"
        )
        cell_expr = "if(is_centre, xxhash64(bucket, centre_tile, met), xxhash64(bucket, met, tile))"
    return tiled.selectExpr(
        f"{cell_expr} AS cell", "is_centre", "doc_id", "component", "size", "parity"
    )


def _spokes(
    cells: DataFrame, likeness: SimilarityConfig, *, nearest_only: bool
) -> DataFrame:
    """Generate candidate pairs between each centre and members of other components that pass the size and parity filters."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell", _PAIR_BATCH_SIZE):
            cell, is_centre, doc_ids, component, size = (
                column.to_numpy() for column in batch.columns[:-1]
            )
            parity = np.frombuffer(
                b"".join(batch["parity"].to_pylist()), np.uint64
            ).reshape(len(batch), -1)
            centres, members = np.flatnonzero(is_centre), np.flatnonzero(~is_centre)
            starts, ends = (
                np.searchsorted(cell[members], cell[centres], side)
                for side in ("left", "right")
            )
            for chunk in iter_chunk_slices(
                lengths_to_offsets(ends - starts), _PAIR_BATCH_SIZE
            ):
                run_ids, offsets = expand_runs((ends - starts)[chunk])
                centre_idx, member_idx = (
                    centres[chunk][run_ids],
                    members[starts[chunk][run_ids] + offsets],
                )
                size_mask = likeness.holds(
                    np.minimum(size[centre_idx], size[member_idx]),
                    np.maximum(size[centre_idx], size[member_idx]),
                )
                centre_idx, member_idx = (
                    idx[size_mask & (component[centre_idx] != component[member_idx])]
                    for idx in (centre_idx, member_idx)
                )
                hamming_distance = np.bitwise_count(
                    parity[centre_idx] ^ parity[member_idx]
                ).sum(axis=1, dtype=np.int64)
                total_size = size[centre_idx] + size[member_idx]
                candidates = np.flatnonzero(
                    likeness.holds(
                        total_size - hamming_distance, total_size + hamming_distance
                    )
                )
                if nearest_only:
                    candidates = candidates[
                        np.lexsort(
                            (hamming_distance[candidates], centre_idx[candidates])
                        )
                    ]
                    candidates = candidates[flag_run_starts(centre_idx[candidates])]
                if len(candidates):
                    pairs = (
                        doc_ids[centre_idx[candidates]],
                        doc_ids[member_idx[candidates]],
                    )
                    yield pa.record_batch(
                        {"doc_id": np.maximum(*pairs), "centre": np.minimum(*pairs)}
                    )

    partitioned = cells.repartition(
        task_count(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell")
    return partitioned.mapInArrow(generate_pairs, "doc_id long, centre long")
