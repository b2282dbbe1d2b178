"""An index for keyword search: which attractions, destinations and cities hold which characters.

A keyword can only be in a text that holds each of the keyword's pairs of neighbouring characters.
The index lists the entries of each single character and each pair, sorted, so a search reads a few
lists and then checks the few entries that are in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.lookups import federated_search

#: What tells entries apart. Only attractions have an id.
ENTRY = ("source", "scenic_id", "scenic_name")


def terms(text: Column) -> Column:
    """The characters and the pairs of neighbouring characters of a text in lower case; none for NULL."""
    characters = F.regexp_extract_all(F.lower(text), F.lit("(?s)."), F.lit(0))
    following = F.slice(characters, F.lit(2), F.size(characters))
    pairs = F.filter(F.zip_with(characters, following, lambda a, b: F.concat(a, b)), lambda p: p.isNotNull())
    return F.coalesce(F.concat(characters, pairs), F.array().cast("array<string>"))


def search_entries(spots: DataFrame, consumption: DataFrame, city_stats: DataFrame) -> DataFrame:
    """All that a search can return, each with its ``terms``."""
    no_id = F.lit(None).cast("long").alias("scenic_id")
    searched = F.flatten(F.array(*[terms(F.col(c)) for c in ("scenic_name", "address", "category")]))
    attractions = spots.select(F.lit(1).alias("source"), F.col("scenic_id").cast("long").alias("scenic_id"), "scenic_name",
                               F.array_sort(F.array_distinct(searched)).alias("terms"))
    named = [df.select(F.lit(source).alias("source"), no_id, F.col(name).alias("scenic_name"),
                       F.array_sort(F.array_distinct(terms(F.col(name)))).alias("terms"))
             for source, df, name in ((2, consumption, "destination"), (3, city_stats, "city"))]
    return attractions.unionByName(named[0]).unionByName(named[1])


def postings(entries: DataFrame) -> DataFrame:
    """One row for each term of each entry."""
    return entries.select(F.explode("terms").alias("term"), *ENTRY).distinct()


def in_term_order(rows: DataFrame) -> DataFrame:
    """Postings in ranges of terms. Long lists go on over several files; each file's statistics say
    which terms it holds."""
    return rows.repartitionByRange("term", *ENTRY).sortWithinPartitions("term", *ENTRY)


def updated_postings(stored: DataFrame, stored_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """The postings after entries were added, changed or removed: those of entries that stay as they
    are come from ``stored``, only the others are made anew.

    ``stored_entries`` and ``entries`` hold a ``version`` of each entry's terms, see ``with_version``."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*ENTRY, "version")]
    fresh = entries.alias("a").join(stored_entries.alias("b"), same, "left_anti")
    gone = stored_entries.alias("a").join(entries.alias("b"), same, "left_anti").select(*ENTRY)
    entry = [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ENTRY]
    return stored.alias("p").join(gone.alias("g"), entry, "left_anti").unionByName(postings(fresh)).distinct()


def with_version(entries: DataFrame) -> DataFrame:
    """Entries with a hash of their terms, which tells whether an entry has changed."""
    return entries.withColumn("version", F.sha2(F.to_json("terms"), 256))


def keyword_terms(spark: SparkSession, keyword: str) -> list[str]:
    """The terms whose lists a search for ``keyword`` needs: its pairs, or its only character."""
    found = spark.range(1).select(terms(F.lit(keyword))).first()[0]
    length = (len(found) + 1) // 2
    return sorted(set(found[length:] or found))


def candidates(index: DataFrame, needed: list[str]) -> DataFrame:
    """The entries that are in the lists of all ``needed`` terms."""
    return index.where(F.col("term").isin(needed)).groupBy(*ENTRY).agg(F.count("term").alias("n")) \
        .where(F.col("n") == len(needed)).select(*ENTRY)


def indexed_search(index: DataFrame, spots: DataFrame, consumption: DataFrame, city_stats: DataFrame, keyword: str) -> DataFrame:
    """The rows of ``federated_search``, found by the index. An empty keyword is in every text."""
    needed = keyword_terms(index.sparkSession, keyword)
    if not needed:
        return federated_search(spots, consumption, city_stats, keyword)
    found = candidates(index, needed)

    def listed(df, source, name, column):
        return df.join(found.where(F.col("source") == source).select(F.col(column).alias(name)), name, "left_semi").select(*df.columns)

    return federated_search(listed(spots, 1, "scenic_id", "scenic_id"), listed(consumption, 2, "destination", "scenic_name"),
                            listed(city_stats, 3, "city", "scenic_name"), keyword)
