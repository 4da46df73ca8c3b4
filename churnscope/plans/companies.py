"""Accounts that are probably one company, told by their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.components import connected_components
from churnscope.sources.sinks import stored

#: Two names match if this share of the longer one's characters, at most, was inserted, deleted or replaced.
ERROR_SHARE = 0.1

#: Names up to this length have one error at most and are compared by the whole name; longer ones by how they begin.
SHORT_NAME = 19
BEGINNING = 10
#: Names that may match a longer one than SHORT_NAME have so many characters at least.
LONG_NAME = 18


def comparable_name(name: Column) -> Column:
    """``name`` in lower case, without white space around it, and with one blank for each white space inside it."""
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _one_less(texts: Column) -> Column:
    """Every string that deleting one character makes of ``texts``, and ``texts`` themselves."""

    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def _keys(name: Column) -> Column:
    """Strings of which two matching names share at least one.

    Two texts that one edit separates become equal when one character of each
    is deleted, and two edits take two deletions.
    """
    none = F.array().cast("array<string>")
    whole = F.when(F.length(name) <= SHORT_NAME, _one_less(F.array(name))).otherwise(none)
    start = F.array(F.substring(name, 1, BEGINNING))
    beginnings = F.transform(_one_less(_one_less(start)), lambda text: F.concat(text, F.lit("\n")))
    return F.concat(whole, F.when(F.length(name) >= LONG_NAME, beginnings).otherwise(none))


def matching_names(names: DataFrame) -> DataFrame:
    """Links (``node``, ``other``) between all ``names`` (``node``, ``name``) that match.

    Names of up to 29 characters lose no match. Longer ones are missed if
    three or more of their errors are among the first ten characters, which at
    the largest distance allowed are 7 % of random errors.
    """
    keyed = names.select("node", F.explode(_keys(F.col("name"))).alias("key"))
    # A key of one name only links nothing, and most keys are of that kind.
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    keyed = stored(keyed.join(shared, "key", "left_semi"), "name-keys")
    pairs = keyed.join(keyed.withColumnRenamed("node", "other"), "key").where("node > other").select("node", "other").distinct()
    found = pairs.join(names, "node").join(names.select(F.col("node").alias("other"), F.col("name").alias("other_name")), "other")
    longer = F.greatest(F.length("name"), F.length("other_name"))
    near = F.levenshtein("name", "other_name") <= F.floor(ERROR_SHARE * longer + 1e-9)
    return found.where(near).select("node", "other")


def account_name_matches(accounts: DataFrame) -> DataFrame:
    """The company of every account: accounts whose names are equal or nearly so, directly or through others.

    ``company_id`` is the smallest ``account_id`` of the group and
    ``company_accounts`` its size. An empty or NULL name is a company of its
    own. Different names are compared once, however many accounts have them.
    """
    named = accounts.select("account_id", comparable_name(F.col("account_name")).alias("name"))
    names = stored(named.where("name != ''").groupBy("name").agg(F.min("account_id").alias("node")), "account-names")
    roots = connected_components(matching_names(names))
    companies = names.join(roots, "node", "left").select("name", F.coalesce("root", "node").alias("company_id"))
    placed = named.join(companies, "name", "left").select("account_id", F.coalesce("company_id", "account_id").alias("company_id"))
    placed = stored(placed, "account-companies")
    sizes = placed.groupBy("company_id").agg(F.count("*").alias("company_accounts"))
    return placed.join(sizes, "company_id").select("account_id", "company_id", "company_accounts")
