"""Near-duplicate detection with an exact Jaccard similarity join on word shingles.

Two sufficiently similar sets share a token in their prefixes under any global token ordering.
Candidates are generated from the rarest-first ordering, and must pass the same prefix filter under two more
orderings before their sets are compared (Rong et al., "Efficient and Scalable Processing of String Similarity
Join", TKDE 2013).

A large cluster of near duplicates has too many similar pairs to enumerate. Pairs are therefore verified in
rounds, skipping those already connected by other edges, which keeps the connected components exact.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    arrays_zip,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from wayfold.llm.arrays import Ragged, splitmix64
from wayfold.llm.components import connected_components, relabel
from wayfold.llm.corpus import (
    DistinctTexts,
    in_group_sample,
    digest,
    join_lookup,
    nulls_last,
)
from wayfold.llm.counting import CountLookup, map_with_global_counts
from wayfold.llm.words import shingle_sets
from wayfold.operators.sizing import splittable
from wayfold.scratch import materialize_to_parquet

# Global token orderings: each sorts by a function of a shingle's document frequency, then by its own seeded hash.
_TOKEN_ORDERINGS = {
    "by_count": lambda counts: counts,
    "by_magnitude": lambda counts: np.ceil(np.log10(counts)),
    "by_chance": lambda counts: counts > 1,
}
_INDEXED_ORDER, *_FURTHER_ORDERS = _TOKEN_ORDERINGS
_SHINGLE_SET_SCHEMA = (
    "text_id long, size long, shared array<long>, counts array<long>, "
    + ", ".join(f"{order} array<long>" for order in _TOKEN_ORDERINGS)
)
_TRIAL_PARTNERS = 32


@dataclass(frozen=True)
class SimilarityClasses:
    """Result of ``jaccard_join``, keyed by ``text_id``.

    ``classes`` has one row per distinct text, and ``connecting`` holds the edges verified to build the classes.
    ``similar`` holds all edges and is evaluated lazily.
    """

    texts: DistinctTexts
    classes: DataFrame
    connecting: DataFrame
    similar: DataFrame

    def members(self) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``."""
        is_empty = col("size") == 0
        return self.texts.per_document(
            self.classes.select("text_id", "size", "component_id", "members")
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            when(is_empty, col("doc_id"))
            .otherwise(col("component_id"))
            .alias("component_id"),
            when(is_empty, 1).otherwise(col("members")).alias("component_size"),
        )

    def links(self) -> DataFrame:
        """Return every edge ``(a, b, similarity)`` between distinct texts, each identified by its minimum ``doc_id``.

        Exact duplicates aren't expanded. Near duplicates are, so unlike ``members`` this is quadratic in class size.
        """
        first_docs = self.texts.rows.select(
            col("text_id").alias("node"), nulls_last("first_doc").alias("component")
        )
        return relabel(relabel(self.similar, first_docs, "a"), first_docs, "b")


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> SimilarityClasses:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    A component's id is its minimum ``doc_id``. The ``threshold`` is inclusive. A text with fewer than
    ``shingle_words`` words is a single shingle. A null, empty or blank text has no shingles and matches nothing.
    Texts are never truncated. Duplicate rows, and rows with a null or duplicate id, are treated as ordinary
    documents; null ids are ignored when choosing a component id. Empty input yields no rows. Shingles are
    compared by 64-bit hashes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    threshold_fraction = Fraction(threshold).limit_denominator(10_000)
    texts = DistinctTexts(docs)
    sets = map_with_global_counts(
        texts.rows.select("text_id", "digest", "text"),
        lambda rows: (
            shingle_sets(Ragged.from_bytes(rows["text"]), shingle_words).values,
            None,
        ),
        partial(_build_ordered_sets, shingle_words, threshold_fraction),
        _SHINGLE_SET_SCHEMA,
    )
    sets = materialize_to_parquet(sets, "shingle-sets")
    candidate_sets = sets.filter(size("shared") > 0)
    postings = _postings(candidate_sets, threshold_fraction)
    unclustered_postings = postings.withColumns(
        {"component": col("text_id"), "outsider": lit(True)}
    )
    similar_pairs = _verify_pairs(
        _pairs_across_components(unclustered_postings, lit(True)),
        candidate_sets,
        threshold_fraction,
    )

    edges = materialize_to_parquet(
        _verify_pairs(
            _pairs_with_representatives(postings), candidate_sets, threshold_fraction
        ),
        "links",
    )
    labels = connected_components(edges)
    # Pair against a small sample of each token's postings first, then all postings of the more frequent tokens.
    for partner_filter in (
        in_group_sample(_TRIAL_PARTNERS, "count", "text_id"),
        col("count") > _TRIAL_PARTNERS,
    ):
        postings = materialize_to_parquet(
            _cross_component_postings(postings, labels), "postings"
        )
        if postings.filter(partner_filter).isEmpty():
            continue
        new_edges = materialize_to_parquet(
            _verify_pairs(
                _pairs_across_components(postings, partner_filter),
                candidate_sets,
                threshold_fraction,
            ),
            "links",
        )
        if not new_edges.isEmpty():
            edges = edges.unionByName(new_edges)
            labels = connected_components(edges)
    return SimilarityClasses(
        texts,
        materialize_to_parquet(
            _build_similarity_classes(texts, sets, labels), "classes"
        ),
        edges,
        similar_pairs,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, only once even if it is duplicated.

    Texts without words match nothing, so they are all kept.
    """
    classes = jaccard_join(docs, shingle_words, threshold).classes
    duplicates = classes.filter((col("members") > 1) & (col("size") > 0)).select(
        "digest", "leads", "component_id"
    )
    joined = join_lookup(docs, duplicates, digest=digest("text"))
    representatives = joined.filter(
        col("leads") & col("row.doc_id").eqNullSafe(col("component_id"))
    )
    return (
        joined.filter(col("leads").isNull())
        .unionByName(representatives.dropDuplicates(["digest"]))
        .select("row.*")
    )


def _build_ordered_sets(
    width: int, share: Fraction, rows: pa.Table, counts_of: CountLookup
) -> dict:
    """Build each text's shingle set and its prefix under every ordering, omitting shingles unique to that text."""
    sets = shingle_sets(Ragged.from_bytes(rows["text"]), width)
    sizes, counts = sets.sizes, counts_of(sets.values)
    min_overlap = -(-sizes * share.numerator // share.denominator)
    can_match = sets.spread(sets.reduce(counts > 1) >= min_overlap)
    sets = sets.keep(can_match)
    counts = counts[can_match]

    result = {
        "text_id": rows["text_id"],
        "size": sizes,
        "shared": sets.keep(counts > 1).to_lists(),
    }
    in_prefix = sets.positions() <= sets.spread(sizes - min_overlap)
    for seed, (name, sort_key) in enumerate(_TOKEN_ORDERINGS.items()):
        order = np.lexsort(
            (splitmix64(sets.values, seed), sort_key(counts), sets.owners())
        )
        in_shared_prefix = in_prefix & (counts[order] > 1)
        result[name] = (
            sets.holding(sets.values[order]).keep(in_shared_prefix).to_lists()
        )
        if name == _INDEXED_ORDER:
            result["counts"] = (
                sets.holding(counts[order]).keep(in_shared_prefix).to_lists()
            )
    return result


def _postings(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per prefix token. If it is a pair's first common token, ``room`` bounds the other set's size."""
    prefix = arrays_zip(
        col(_INDEXED_ORDER).alias("token"), col("counts").alias("count")
    )
    prefixes = sets.select(
        "text_id",
        "size",
        size("shared").cast("long").alias("n_shared"),
        prefix.alias("prefix"),
    )
    tokens = prefixes.select(
        "text_id", "size", "n_shared", posexplode("prefix").alias("skipped", "entry")
    )
    max_overlap = col("n_shared") - col("skipped")
    max_partner_size = floor(
        max_overlap * (share.numerator + share.denominator) / share.numerator
    ) - col("size")
    return tokens.select("entry.*", "text_id", "size", max_partner_size.alias("room"))


def _passes_size_filter(other_col: str) -> Column:
    return (col("size") <= col(f"{other_col}.room")) & (
        col(f"{other_col}.size") <= col("room")
    )


def _distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return rows.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()


def _pairs_with_representatives(postings: DataFrame) -> DataFrame:
    """Pair each token's texts with a representative: the one with the least unique content (highest ``room / size``)."""
    rank_key = struct(
        (col("room") / col("size")).alias("slack"), "text_id", "size", "room"
    )
    representatives = postings.groupBy("token").agg(F.max(rank_key).alias("leader"))
    pairs = postings.join(splittable(representatives), "token").filter(
        col("text_id") != col("leader.text_id")
    )
    return _distinct_pairs(
        pairs.filter(_passes_size_filter("leader")), "text_id", "leader.text_id"
    )


def _cross_component_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep postings whose token spans multiple components. ``outsider`` flags those outside the token's largest one."""
    postings = relabel(
        postings.drop("outsider").withColumn("component", col("text_id")),
        labels,
        "component",
    )
    posting_counts = postings.groupBy("token", "component").agg(
        count("*").alias("holders")
    )
    token_stats = posting_counts.groupBy("token").agg(
        F.max(struct("holders", "component"))["component"].alias("largest"),
        count("*").alias("components"),
    )
    cross_component = postings.join(
        splittable(token_stats.filter(col("components") > 1)), "token"
    )
    return cross_component.select(
        *postings.columns, (col("component") != col("largest")).alias("outsider")
    )


def _pairs_across_components(postings: DataFrame, partner_filter: Column) -> DataFrame:
    """Pair ``outsider`` postings with same-token postings in other components that satisfy ``partner_filter``.

    The size filter is applied to each token's distinct ``(size, room)`` buckets before joining to individual
    postings. A posting with no compatible bucket is therefore cheap, however many texts contain the token.
    """
    partners = postings.filter(partner_filter).select(
        "token",
        struct("size", "room").alias("shape"),
        col("text_id").alias("partner"),
        col("component").alias("partner_component"),
    )
    size_buckets = splittable(partners.select("token", "shape").distinct())
    size_compatible = (
        postings.filter("outsider")
        .join(size_buckets, "token")
        .filter(_passes_size_filter("shape"))
    )
    pairs = size_compatible.join(partners, ["token", "shape"]).filter(
        col("component") != col("partner_component")
    )
    return _distinct_pairs(pairs, "text_id", "partner")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Keep the ``pairs`` that pass the remaining prefix filters and have a Jaccard similarity of at least ``share``."""
    for side in ("a", "b"):
        set_struct = struct("size", "shared", *_FURTHER_ORDERS).alias(f"set_{side}")
        pairs = pairs.join(sets.select(col("text_id").alias(side), set_struct), side)
    prefix_filters = array(
        *(
            arrays_overlap(f"set_a.{order}", f"set_b.{order}")
            for order in _FURTHER_ORDERS
        )
    )
    overlap = when(
        array_min(prefix_filters),
        size(array_intersect("set_a.shared", "set_b.shared")).cast("long"),
    )
    total_size = col("set_a.size") + col("set_b.size")
    with_overlap = pairs.select(
        "a", "b", overlap.alias("overlap"), total_size.alias("both")
    )
    meets_threshold = (
        col("overlap") * (share.numerator + share.denominator)
        >= col("both") * share.numerator
    )
    similarity = col("overlap") / (col("both") - col("overlap"))
    return with_overlap.filter(meets_threshold).select(
        "a", "b", similarity.alias("similarity")
    )


def _build_similarity_classes(
    texts: DistinctTexts, sets: DataFrame, labels: DataFrame
) -> DataFrame:
    """Label each text with its component's minimum id and document count. ``leads`` flags the representative."""
    with_size = texts.rows.drop("text").join(sets.select("text_id", "size"), "text_id")
    labelled = relabel(
        with_size.withColumn("component", col("text_id")), labels, "component"
    )
    components = labelled.groupBy("component").agg(
        F.min("first_doc").alias("component_id"),
        F.sum("copies").alias("members"),
        F.min(struct(nulls_last("first_doc"), "digest"))["digest"].alias("leader"),
    )
    is_representative = (col("digest") == col("leader")).alias("leads")
    joined = labelled.join(splittable(components), "component")
    return joined.select(
        "text_id", "digest", "size", "component_id", "members", is_representative
    )
