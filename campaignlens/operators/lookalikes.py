"""Account names that are one typing error apart, found through an index instead of by comparing all names.

Two names are at most one inserted, missing or wrong character apart only if they are equal once each has lost one
character at most. So every name is indexed under itself and under all its forms with one character left out, and names
meet by equality. An exact check follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column) -> Column:
    """A name and all its forms without one of its characters."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), without))


def one_edit_apart(terms: DataFrame, names: DataFrame) -> DataFrame:
    """(term, name): for each term the names that are it or one typing error away from it. Both tables hold distinct texts."""
    asked = terms.select("term", F.explode(shortened(F.col("term"))).alias("form"))
    index = names.select("name", F.explode(shortened(F.col("name"))).alias("form"))
    return asked.join(index, "form").select("term", "name").distinct().where(F.levenshtein("term", "name") <= 1)


def search_accounts(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, id): the measured posts of all accounts whose handle is a search term up to one typing error, ignoring case."""
    handle = F.lower("username").alias("name")
    names = posts.select(handle).where("name IS NOT NULL").distinct()
    wanted = terms.select(F.lower("term").alias("term")).where("term IS NOT NULL").distinct()
    return one_edit_apart(wanted, names).join(posts.select("id", handle), "name").select("term", "id")


def account_lookalikes(posts: DataFrame) -> DataFrame:
    """Each account with the busiest account one typing error away, if that has more posts than its own.

    Such names are mostly misspelt entries that split an account's figures, or imitations of a known account.
    """
    accounts = posts.where("username IS NOT NULL").groupBy(F.lower("username").alias("name")).agg(F.count(F.lit(1)).alias("posts"))
    pairs = one_edit_apart(accounts.select(F.col("name").alias("term")), accounts.select("name"))
    own = accounts.select(F.col("name").alias("term"), F.col("posts").alias("own_posts"))
    busier = pairs.join(accounts, "name").join(own, "term").where("posts > own_posts")
    # Of equally busy ones the first by name.
    found = busier.groupBy("term", "own_posts").agg(F.min(F.struct((-F.col("posts")).alias("rank"), "name")).alias("best"))
    return found.select(
        F.col("term").alias("account"),
        F.col("own_posts").alias("posts"),
        F.col("best.name").alias("similar_account"),
        (-F.col("best.rank")).alias("similar_posts"),
    )
