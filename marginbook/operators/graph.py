"""Accounts linked through shared transaction hashes or addresses, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_tokens(clean_transfers: DataFrame) -> DataFrame:
    """Distinct (account_id, token) edges: a hash or an address seen on the account's transfers.

    Addresses are one namespace whether they appear as sender or receiver;
    hashes are kept apart by a prefix.
    """
    tokens = F.array(
        F.when(F.col("transaction_hash").isNotNull(), F.concat(F.lit("h:"), "transaction_hash")),
        F.when(F.col("to_address").isNotNull(), F.concat(F.lit("a:"), "to_address")),
        F.when(F.col("from_address").isNotNull(), F.concat(F.lit("a:"), "from_address")))
    return (clean_transfers.select("account_id", F.explode(tokens).alias("token"))
            .where(F.col("token").isNotNull()).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph; ``edges`` holds two columns of node ids.

    Returns node and component, the smallest id reachable, for every node with
    an edge to another one. Each round links all neighbours of a node to the
    smallest of them, first the larger and then the smaller ones, which
    shortens paths so fast that the number of rounds grows with the logarithm
    of a chain's length. Rounds go on until no edge changes, and each is
    checkpointed. Minima are taken by aggregation and joined back, so a node
    with very many neighbours is never gathered in one place.
    """
    links = (edges.toDF("a", "b").where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).distinct().checkpoint())
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def linked_accounts(clean_transfers: DataFrame) -> DataFrame:
    """Groups of two or more accounts that share a hash or an address, directly or through others.

    All accounts of a token are linked to the smallest of them, so a token
    shared by very many accounts adds one edge per account. The group's id is
    its smallest account.
    """
    tokens = account_tokens(clean_transfers)
    first = tokens.groupBy("token").agg(F.min("account_id").alias("first"))
    groups = connected_components(tokens.join(first, "token").select("account_id", "first"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("group_id"), "size")
