"""Cluster verified near-duplicates from LSH buckets without comparing all pairs.

Each member is first compared with the leaders of its buckets, which links a cluster of
near-duplicates at a cost linear in its size. Only members left outside their bucket's largest
group are then compared with the rest, using a tiled join. Pairs within a group are never
generated, since they cannot change the result. Everything uses native DataFrame operations.

When bucket rows far outnumber the items, `find_pairs_and_hot_buckets` self-joins the small
buckets directly, one slice at a time, and leaves only the hot buckets to the approach above.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.components import connected_components
from feedgauge.llm.skew import join_summary
from feedgauge.llm.workspace import Materializer, run_in_passes, workspace
from feedgauge.operators.partitioning import broadcast_if_small

# Minimum members per tile side. Tiles grow beyond this if each core still gets a few of them.
BASE_TILE_SIZE = 256
TILES_PER_CORE = 4

# A bucket is hot if it has at least `HOT_BUCKET_SAMPLE_THRESHOLD` items in a 1/`SAMPLE_STEP` sample.
SAMPLE_STEP = 32
HOT_BUCKET_SAMPLE_THRESHOLD = 6

# Target number of small-bucket members in each task's hash table, regardless of input size.
MEMBERS_PER_TASK = 1 << 18

PairPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class BucketSlice:
    """A subset of each item's `buckets`, as an array that explodes to at most `members` total rows.

    Only the listed `traits` are shuffled with those rows, so `likely` must not read any others.
    """

    buckets: Column
    members: int
    traits: Sequence[str]
    likely: PairPredicate


@dataclass(frozen=True)
class MatchCriteria:
    """Rules for selecting candidate pairs in a bucket by their `traits` and verifying them.

    Pairs that satisfy `likely`, which implies at least `shared_buckets` common buckets, are never
    missed. Pairs that only satisfy `plausible` are checked when one side is a bucket leader.
    `verified` filters `(a, b)` rows to true matches. `detailed` may enrich `traits` with fields that
    only `likely` reads; it only receives members of buckets with multiple groups after the leader
    pass. `pooled` finds the same pairs with fewer comparisons when matches share many buckets.
    """

    plausible: PairPredicate
    likely: PairPredicate
    verified: Callable[[DataFrame], DataFrame]
    shared_buckets: int = 1
    detailed: Callable[[DataFrame], DataFrame] = lambda members: members
    pooled: bool = False


def shared_buckets(items: DataFrame, store: Materializer) -> DataFrame:
    """Explode items (`id`, `traits`, `buckets`) into one row per bucket, dropping singleton buckets.

    Each row also includes the bucket's `size` and its `leader`, the smallest id in the bucket.
    """
    members = items.select("id", F.explode_outer("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("leader")
    )
    shared_members = join_summary(members, bucket_stats.filter("size > 1"), "bucket")
    return store(shared_members.join(items.select("id", "traits"), "id"))


def find_pairs_and_hot_buckets(
    items: DataFrame, slices: Sequence[BucketSlice], store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the `likely` pairs from small buckets and the `shared_buckets` rows for hot buckets.

    Each bucket belongs to one of `slices`. Pairs have `a` > `b` and a collision count, `meetings`.
    Buckets are classified as small or hot from a sample, but both paths process every member.
    """
    # Project the array first because Spark may skip codegen for the argument of an explode.
    members = items.select(
        "id",
        F.concat(*(bucket_slice.buckets for bucket_slice in slices)).alias("buckets"),
    )
    members = members.select("id", F.explode_outer("buckets").alias("bucket"))
    sample_counts = (
        members.filter(F.xxhash64("id") % SAMPLE_STEP == 0).groupBy("bucket").count()
    )
    with workspace(items.sparkSession) as temp_store:
        hot_buckets = temp_store(
            sample_counts.filter(F.col("count") >= HOT_BUCKET_SAMPLE_THRESHOLD).select(
                "bucket"
            )
        )
        hot_buckets = broadcast_if_small(hot_buckets, hot_buckets.count())
        pairs = run_in_passes(
            len(slices),
            lambda i: _small_bucket_pairs(items, slices[i], hot_buckets),
            temp_store,
        )
        hot_members = members.join(hot_buckets, "bucket", "left_semi").groupBy("id")
        hot_members = hot_members.agg(F.collect_list("bucket").alias("buckets"))
        return (
            store(pairs.groupBy("a", "b").agg(F.count("*").alias("meetings"))),
            shared_buckets(
                temp_store(hot_members.join(items.select("id", "traits"), "id")), store
            ),
        )


def link_members(
    members: DataFrame,
    criteria: MatchCriteria,
    store: Materializer,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Return `id` and `root` for each member connected to a smaller id by verified pairs.

    Additional `pairs` from `find_pairs_and_hot_buckets` are also checked. For those, an item's
    leader is the smallest id it collides with more often than expected by chance.
    """
    leader_pairs = _leader_pairs(members, criteria)
    if pairs is not None:
        leader_pairs = store(
            leader_pairs.union(
                pairs.filter("meetings > 2").groupBy("a").agg(F.min("b"))
            ).distinct()
        )
    groups = connected_components(criteria.verified(leader_pairs), store)
    multi_group_members = store(
        _multi_group_buckets(
            _drop_largest_buckets(members, criteria.shared_buckets), groups
        )
    )
    followers = multi_group_members.filter("id != leader")
    candidates = _cross_group_candidate_pairs(
        (
            _merge_buckets_by_main_group(followers, store)
            if criteria.pooled
            else followers
        ),
        criteria,
    )
    if pairs is not None:
        candidates = candidates.union(
            _filter_cross_group_pairs(pairs, groups)
        ).subtract(leader_pairs)
    candidates = store(candidates)
    if candidates.isEmpty():
        return groups
    return connected_components(groups.union(criteria.verified(candidates)), store)


def _small_bucket_pairs(
    items: DataFrame, bucket_slice: BucketSlice, hot_buckets: DataFrame
) -> DataFrame:
    """Return one `(a, b)` row per collision of a `likely` pair in the slice's small buckets."""
    traits = (F.col("traits")[name].alias(name) for name in bucket_slice.traits)
    num_cores = items.sparkSession.sparkContext.defaultParallelism
    members = (
        items.select(bucket_slice.buckets.alias("buckets"), "id", *traits)
        .select(F.explode_outer("buckets").alias("bucket"), "id", *bucket_slice.traits)
        .join(hot_buckets, "bucket", "left_anti")
        .repartition(
            max(math.ceil(bucket_slice.members / MEMBERS_PER_TASK), num_cores), "bucket"
        )
    )
    a, b = (
        members.toDF(
            "bucket", side, *(f"{side}_{name}" for name in bucket_slice.traits)
        )
        for side in "ab"
    )
    trait_structs = (
        F.struct(*(F.col(f"{side}_{name}").alias(name) for name in bucket_slice.traits))
        for side in "ab"
    )
    return (
        a.join(b.hint("shuffle_hash"), "bucket")
        .filter((F.col("a") > F.col("b")) & bucket_slice.likely(*trait_structs))
        .select("a", "b")
    )


def _filter_cross_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        pairs.join(groups.toDF("a", "root_a"), "a", "left")
        .join(groups.toDF("b", "root_b"), "b", "left")
        .filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
        .select("a", "b")
    )


def _leader_pairs(members: DataFrame, criteria: MatchCriteria) -> DataFrame:
    leaders = members.filter("id = leader").select(
        "leader", F.col("traits").alias("leader_traits")
    )
    followers = members.filter("id != leader").select("id", "leader", "traits")
    return (
        join_summary(followers.distinct(), leaders.distinct(), "leader")
        .filter(criteria.plausible(F.col("traits"), F.col("leader_traits")))
        .select(F.col("id").alias("a"), F.col("leader").alias("b"))
    )


def _drop_largest_buckets(members: DataFrame, min_shared: int) -> DataFrame:
    """Drop each member's `min_shared - 1` largest buckets (prefix filtering).

    Two members with `min_shared` common buckets still collide in the smallest of them, while
    buckets caused only by boilerplate, such as a common footer, are pruned.
    """
    if min_shared == 1:
        return members
    size_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("size"), "bucket")
    )
    return members.withColumn("place", size_rank).filter(F.col("place") >= min_shared)


def _multi_group_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return members of multi-group buckets, flagging those `outside` the largest (`main`) group."""
    labelled = members.join(groups, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    bucket_stats = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).alias("main"),
            F.sum("count").alias("members"),
        )
        .withColumn("outsiders", F.col("members") - F.col("main.count"))
        .filter("outsiders > 0")
    )
    main_root = F.col("main.root")
    return join_summary(labelled, bucket_stats, "bucket").select(
        *("bucket", "id", "leader", "root", "traits", "members", "outsiders"),
        (F.col("root") != main_root).alias("outside"),
        main_root.alias("main"),
    )


def _merge_buckets_by_main_group(
    followers: DataFrame, store: Materializer
) -> DataFrame:
    """Merge buckets with the same main group when doing so reduces comparisons.

    An item outside the group is then compared with each group member once, not once per bucket.
    Members of a merged bucket list their original `buckets`; the column is null for other rows.
    """
    member_columns = ("id", "root", "traits", "outside")
    unique_members = store(
        followers.groupBy("main", *member_columns).agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("outsiders").alias("comparisons"),
        )
    )
    group_stats = unique_members.groupBy("main").agg(
        F.count("*").alias("members"),
        F.count_if("outside").alias("outsiders"),
        F.sum("comparisons").alias("apart"),
    )
    mergeable_groups = store(group_stats.filter("members * outsiders < apart"))
    columns = (*member_columns, "members", "outsiders")
    merged = unique_members.join(mergeable_groups.filter("outsiders > 0"), "main")
    merged = merged.select(F.xxhash64("main").alias("bucket"), *columns, "buckets")
    unmerged = followers.join(mergeable_groups, "main", "left_anti").select(
        "bucket", *columns
    )
    return merged.unionByName(unmerged, allowMissingColumns=True)


def _choose_tile_size(members: DataFrame) -> int:
    """Choose a tile side length that distributes the comparisons across all cores.

    Each member is replicated across a full row of tiles. With a fixed tile size, the replicated
    rows would grow quadratically with bucket size; with this one, they grow linearly.
    """
    num_comparisons = members.agg(F.sum("outsiders")).first()[0] or 0
    num_tiles = TILES_PER_CORE * members.sparkSession.sparkContext.defaultParallelism
    return max(math.isqrt(num_comparisons // num_tiles), BASE_TILE_SIZE)


def _cross_group_candidate_pairs(
    followers: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return the `likely` pairs that share a bucket but belong to different groups."""
    tile_size = _choose_tile_size(followers)

    def assign_tile(count_column: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.ceil(F.col(count_column) / tile_size))

    def explode_tiles(count_column: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_column) / tile_size) - 1)
        )

    followers = criteria.detailed(followers)
    fields = ["id", "root", "traits", "outside"]
    is_candidate = criteria.likely(F.col("p.traits"), F.col("q.traits"))
    if criteria.pooled:
        fields.append("buckets")
        is_candidate &= F.coalesce(
            F.arrays_overlap("p.buckets", "q.buckets"), F.lit(True)
        )
    p, q = (F.struct(*fields).alias(side) for side in "pq")
    outside_members = followers.filter("outside").select(
        "bucket",
        assign_tile("outsiders").alias("x"),
        explode_tiles("members").alias("y"),
        p,
    )
    all_members = followers.select(
        "bucket",
        explode_tiles("outsiders").alias("x"),
        assign_tile("members").alias("y"),
        q,
    )
    return (
        outside_members.join(all_members, ["bucket", "x", "y"])
        .filter("p.root != q.root AND (NOT q.outside OR p.id > q.id)")
        .filter(is_candidate)
        .select(
            F.greatest("p.id", "q.id").alias("a"), F.least("p.id", "q.id").alias("b")
        )
        .distinct()
    )
