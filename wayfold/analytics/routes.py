"""Find trips that follow identical or similar routes."""

import json
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    format_string,
    from_json,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from wayfold.analytics.maps import cell_entries
from wayfold.functions.fingerprints import fingerprint
from wayfold.functions.grid import cell_columns, cell_from_id, cell_id
from wayfold.operators.blocks import (
    POINT_KEY,
    concatenate_text,
    with_running_total,
    join_trip_values,
)
from wayfold.operators.frames import union_by_name, with_prefix
from wayfold.operators.sizing import scale_shuffle_partitions, splittable
from wayfold.scratch import materialize

_NUM_MINHASHES = 64
# Band width -> number of bands. Wide bands are selective enough to find a match in a dense city centre,
# while narrow bands improve recall where there is little traffic.
_LSH_BANDS = {2: 8, 3: 12, 4: 16, 6: 16, 8: 12}
_ESTIMATE_SLACK = 0.15
_MASK_COLUMNS = tuple(f"mask_{word}" for word in range(4))
_TRIPS_PER_ROW = 8192


def popular_routes(
    points: DataFrame,
    cells_per_degree: int = 100,
    min_cells: int = 3,
    min_trips: int = 2,
) -> DataFrame:
    """Return the cell sequences that several trips follow from start to end, formatted as ``y:x>y:x>...``.

    Trips are compared by fingerprint, and the route string is built only for shared routes.
    """
    entries = materialize(
        cell_entries(points, cells_per_degree, "trip").select(*POINT_KEY, "cell")
    )
    routes = materialize(
        with_running_total(entries, "number", lit(1))
        .groupBy("trip")
        .agg(fingerprint("number", "cell").alias("route"))
        .filter(col("route.rows") >= min_cells)
        .groupBy("route")
        .agg(F.count("*").alias("trips"), F.min("trip").alias("trip"))
        .filter(col("trips") >= min_trips)
    )
    cell_text = format_string("%d:%d", *cell_from_id(col("cell")))
    route_texts = concatenate_text(
        join_trip_values(entries, routes.select("trip")), cell_text, ">", "trip", {}
    )
    formatted_routes = routes.join(route_texts, "trip").select(
        "text", "route.rows", "trips", "trip"
    )
    return formatted_routes.toDF("route", "cells", "trips", "first_trip")


def distinct_trip_cells(points: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the distinct (``trip``, ``cell``) pairs in ``points``."""
    return points.select(
        "trip", cell_id(*cell_columns(cells_per_degree).values()).alias("cell")
    ).distinct()


def similar_routes(
    points: DataFrame,
    min_similarity: float = 0.7,
    cells_per_degree: int = 200,
    min_cells: int = 5,
) -> DataFrame:
    """For each trip, return another trip with a similarity of at least ``min_similarity``, if one exists.

    Similarity is the exact Jaccard index of the two trips' cell sets. Most trips find a match among two
    members sampled from each of their MinHash LSH buckets. The rest fall back to prefix filtering: they are
    compared with every trip that shares one of their rarest cells, which has no false negatives. Cell bitmasks
    prune nearly all dissimilar pairs early, so only likely matches are shuffled and compared cell by cell.
    """
    with scale_shuffle_partitions(points):
        cells = materialize(distinct_trip_cells(points, cells_per_degree))
        trips = materialize(_build_trip_features(cells, min_cells))

        bitmasks = trips.select("id", "size", *_MASK_COLUMNS)
        lsh_candidates = _join_pair_features(
            _lsh_candidate_pairs(trips), bitmasks, "id"
        ).filter(_jaccard(_overlap_upper_bound()) >= min_similarity)
        shared_hash_count = array_size(array_intersect("signature", "other_signature"))
        similar_pairs = _filter_similar_pairs(
            lsh_candidates, trips, "id", min_similarity
        )
        similar_pairs = similar_pairs.filter(
            shared_hash_count >= (min_similarity - _ESTIMATE_SLACK) * _NUM_MINHASHES
        )
        both_directions = stack(
            lit(2), "trip", "other_trip", "other_trip", "trip"
        ).alias("trip", "other_trip")
        lsh_matches = materialize(
            _select_best_matches(similar_pairs.select(both_directions, "similarity"))
        )

        prefix_cells = materialize(
            _select_prefix_cells(cells, min_similarity, min_cells)
        )
        prefix_candidates = _prefix_candidate_pairs(
            prefix_cells.join(lsh_matches, "trip", "left_anti"),
            prefix_cells,
            min_similarity,
        )
        return union_by_name(
            lsh_matches,
            materialize(
                _select_best_matches(
                    _filter_similar_pairs(
                        prefix_candidates, trips, "trip", min_similarity
                    )
                )
            ),
        )


def _build_trip_features(cells: DataFrame, min_cells: int) -> DataFrame:
    """Build one row per trip with enough cells: ``id``, ``cells``, ``size``, bitmasks and MinHash ``signature``."""
    signature = array(
        *(F.min(F.hash(lit(seed), "cell")) for seed in range(_NUM_MINHASHES))
    )
    features = {
        "size": F.count("*"),
        "cells": collect_list("cell"),
        "signature": signature,
        **_bitmask_aggregates(),
    }
    # A partially aggregated signature is far larger than the few cells it summarises, so shuffle the cells instead.
    trips = (
        cells.repartition("trip")
        .groupBy("trip")
        .agg(*(value.alias(name) for name, value in features.items()))
    )
    return trips.filter(col("size") >= min_cells).withColumn(
        "id", monotonically_increasing_id()
    )


def _bitmask_aggregates() -> dict[str, Column]:
    """Return XOR aggregates for the 64-bit words of a bitmask in which each ``cell`` flips one bit."""
    word_index = pmod(xxhash64("cell"), lit(len(_MASK_COLUMNS)))
    bit = expr("shiftleft(1L, pmod(hash(cell), 64))")
    return {
        name: bit_xor(when(word_index == i, bit).otherwise(0))
        for i, name in enumerate(_MASK_COLUMNS)
    }


def _overlap_upper_bound() -> Column:
    """Return an upper bound on shared cells. Each differing mask bit implies a cell that only one trip has."""
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}"))) for name in _MASK_COLUMNS
    )
    return least(
        "size",
        "other_size",
        shiftright(col("size") + col("other_size") - hamming_distance, 1),
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _join_pair_features(pairs: DataFrame, trips: DataFrame, key: str) -> DataFrame:
    """Join the columns of ``trips`` to both sides of ``pairs``, on ``key`` and ``other_<key>``."""
    other_trips = with_prefix(trips, "other_", trips.columns)
    other_key = f"other_{key}"
    return pairs.select(key, other_key).join(trips, key).join(other_trips, other_key)


def _filter_similar_pairs(
    pairs: DataFrame, trips: DataFrame, key: str, min_similarity: float
) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` and keep the ``pairs`` that reach ``min_similarity``."""
    overlap = array_size(array_intersect("cells", "other_cells"))
    pair_features = _join_pair_features(
        pairs, trips.filter(col("trip").isNotNull()), key
    )
    return pair_features.withColumn("similarity", _jaccard(overlap)).filter(
        col("similarity") >= min_similarity
    )


def _select_best_matches(similar_pairs: DataFrame) -> DataFrame:
    return similar_pairs.groupBy("trip").agg(
        min_by("other_trip", struct(-col("similarity"), "other_trip")).alias(
            "similar_trip"
        ),
        F.max("similarity").alias("similarity"),
    )


def _select_prefix_cells(
    cells: DataFrame, min_similarity: float, min_cells: int
) -> DataFrame:
    """Select each trip's prefix: the cells that could be the rarest one it shares with a similar trip.

    With a trip's cells ordered rarest first, ``left`` counts the current cell and all those after it.
    """
    cell_frequencies = cells.groupBy("cell").agg(F.count("*").alias("traffic"))
    trip_window = Window.partitionBy("trip")
    ranked = cells.join(splittable(cell_frequencies), "cell").select(
        "trip",
        "cell",
        "traffic",
        *(
            mask.over(trip_window).alias(name)
            for name, mask in _bitmask_aggregates().items()
        ),
        F.count("*").over(trip_window).alias("size"),
        row_number().over(trip_window.orderBy(desc("traffic"), "cell")).alias("left"),
    )
    return ranked.filter(
        (col("size") >= min_cells) & (col("left") / col("size") >= min_similarity)
    )


def _prefix_candidate_pairs(
    probe_cells: DataFrame, prefix_cells: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair the trips in ``probe_cells`` with trips that share a prefix cell and have enough cells left to be similar.

    Each cell's trips are first grouped by size and prefix position, so a group that cannot match is pruned
    as a whole. The remaining groups are filtered by bitmask within the join stage.
    """
    other_cells = with_prefix(
        prefix_cells, "other_", ["trip", "size", "left", *_MASK_COLUMNS]
    )
    salt = pmod(xxhash64("other_trip"), ceil(col("traffic") / _TRIPS_PER_ROW)).alias(
        "part"
    )
    posting_list = collect_list(
        struct(*(f"other_{name}" for name in ("trip", *_MASK_COLUMNS)))
    ).alias("holders")
    inverted_index = other_cells.groupBy("cell", "other_size", "other_left", salt).agg(
        posting_list
    )
    remaining_cells = least("left", "other_left")
    return (
        probe_cells.join(inverted_index, "cell")
        .filter(_jaccard(remaining_cells) >= min_similarity)
        .select(
            "trip",
            "size",
            "other_size",
            remaining_cells.alias("left"),
            *_MASK_COLUMNS,
            inline("holders"),
        )
        .filter(
            (_jaccard(_overlap_upper_bound()) >= min_similarity)
            & (col("trip") != col("other_trip"))
        )
        .groupBy("trip", "other_trip", "size", "other_size")
        .agg((F.count("*") + F.min("left") - 1).alias("at_most"))
        .filter(_jaccard(col("at_most")) >= min_similarity)
    )


def _lsh_candidate_pairs(trips: DataFrame) -> DataFrame:
    """Pair each trip with two sampled members of each of its buckets. Pairs are distinct, with ``id < other_id``."""
    bucket = explode(_lsh_buckets(col("signature"))).alias("bucket")
    members = trips.select("id", xxhash64("trip").alias("name"), bucket)
    sample_key = xxhash64("name", "bucket")
    sampled_members = (
        members.groupBy("bucket")
        .agg(
            min_by("id", sample_key).alias("one"),
            max_by("id", sample_key).alias("another"),
        )
        .filter(col("one") != col("another"))
    )
    return (
        members.join(splittable(sampled_members), "bucket")
        .select("id", explode(array("one", "another")).alias("drawn"))
        .filter(col("id") != col("drawn"))
        .select(
            least("id", "drawn").alias("id"), greatest("id", "drawn").alias("other_id")
        )
        .distinct()
    )


def _lsh_buckets(signature: Column) -> Column:
    rng = random.Random(0)
    bands = [
        rng.sample(range(_NUM_MINHASHES), width)
        for width, count in _LSH_BANDS.items()
        for _ in range(count)
    ]
    return transform(
        from_json(lit(json.dumps(bands)), "array<array<int>>"),
        lambda band, band_index: xxhash64(
            band_index, transform(band, lambda position: signature[position])
        ),
    )
