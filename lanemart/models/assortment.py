"""Recommend sub-categories for a seller to list next, based on what similar sellers offer.

MinHash bucketing avoids pairwise comparisons. Each of several MinHashes assigns a seller to one
peer group, and two sellers share a group with probability equal to the Jaccard similarity of their
assortments. Sub-categories common in a seller's groups are therefore those similar sellers offer.

Each group generates its top-k sub-categories as candidates for each member, where k is the number
the member already lists plus the number requested, so the group's best new ones are always
included. The cost thus scales with the number of offers, not the number of sub-categories.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lanemart.functions.labels import is_classified
from lanemart.functions.numbers import ratio
from lanemart.operators.frames import sum_by_keys
from lanemart.operators.joins import Lookup
from lanemart.operators.sellers import prepare_listings
from lanemart.scratch import materialize

_OFFER_KEYS = ["provider_key", "sub_category"]
_PEER_GROUPS = 12


def recommend_assortment(
    listings: DataFrame, cutoff_date: date, per_seller: int = 3
) -> DataFrame:
    """Recommend the top new sub-categories for each seller with listings before ``cutoff_date``.

    ``adopted`` indicates whether the seller later listed the recommended sub-category.
    """
    is_train = col("listing_date") < cutoff_date
    offers = materialize(
        prepare_listings(listings)
        .filter(is_classified(col("sub_category")))
        .groupBy(*_OFFER_KEYS)
        .agg(count_if(is_train).alias("early"), count_if(~is_train).alias("later"))
    )
    train_offers = offers.filter("early > 0").select(*_OFFER_KEYS)
    sellers = materialize(assign_peer_groups(train_offers, per_seller))
    votes = score_peer_candidates(train_offers, sellers)
    fallbacks = _popular_offers(train_offers, sellers)
    candidates = sum_by_keys(_OFFER_KEYS, votes, fallbacks, offers)
    rank_window = Window.partitionBy("provider_key").orderBy(
        desc("votes"), desc("sellers"), "sub_category"
    )
    return (
        candidates.filter("early = 0 AND (votes > 0 OR sellers > 0)")
        .withColumn("suggestion_rank", row_number().over(rank_window))
        .filter(col("suggestion_rank") <= per_seller)
        .select(
            "provider_key",
            "suggestion_rank",
            "sub_category",
            expr("later > 0 AS adopted"),
        )
    )


def assign_peer_groups(offers: DataFrame, per_seller: int) -> DataFrame:
    """Compute each seller's peer ``groups`` and the candidate count ``needed`` for enough new ones."""
    minhashes = (
        F.min(xxhash64(lit(seed), "sub_category")) for seed in range(_PEER_GROUPS)
    )
    n_candidates = (count("*") + per_seller).cast("int").alias("needed")
    return offers.groupBy("provider_key").agg(
        array(*minhashes).alias("groups"), n_candidates
    )


def score_peer_candidates(offers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Score each seller's candidates per peer group by the share offering them, in millionths."""
    members = sellers.select("provider_key", "needed", explode("groups").alias("peers"))
    rank_window = Window.partitionBy("peers").orderBy(desc("count"), "sub_category")
    # All members offer the sub-category behind the group's MinHash, so the top count is its size.
    group_size = first("count").over(rank_window)
    # Integer sums are order-independent, which keeps ties and the ranking deterministic.
    votes = (ratio("count", group_size) * 1_000_000).cast("long")
    group_rankings = materialize(
        members.join(offers, "provider_key")
        .groupBy("peers", "sub_category")
        .count()
        .withColumns({"place": row_number().over(rank_window), "votes": votes})
    )
    requested_ranks = members.withColumn("place", explode(sequence(lit(1), "needed")))
    candidates = Lookup.measured(group_rankings).attach_to(
        requested_ranks, ["peers", "place"], "inner"
    )
    return candidates.select(*_OFFER_KEYS, "votes")


def _popular_offers(offers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the top ``needed`` sub-categories by overall popularity for each seller."""
    max_candidates = sellers.agg(F.max("needed")).first()[0] or 0
    ranking = (
        offers.groupBy("sub_category")
        .agg((-count("*")).alias("rarity"))
        .orderBy("rarity", "sub_category")
        .limit(max_candidates)
        .agg(sort_array(collect_list(struct("rarity", "sub_category"))))
    )
    return (
        sellers.withColumn("popular", F.slice(ranking.scalar(), lit(1), col("needed")))
        .select("provider_key", inline("popular"))
        .select(*_OFFER_KEYS, (-col("rarity")).alias("sellers"))
    )
