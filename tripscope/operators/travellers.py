"""What reviewers have in common, and how they travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.timelines import with_earlier

#: Attractions of one user that are paired in one task, about. Users with more are spread over several.
BLOCK = 512


def visited_attractions(facts: DataFrame) -> DataFrame:
    """The distinct attractions of each known user: ``user_id``, ``scenic_id``."""
    return facts.where("user_id IS NOT NULL AND scenic_id IS NOT NULL").select("user_id", "scenic_id").distinct()


def shared_reviewers(visits: DataFrame, block: int = BLOCK) -> DataFrame:
    """``a`` < ``b`` and ``shared``, the number of users who reviewed both.

    A user's attractions are dealt into blocks, and pairs of blocks into tasks. So the pairs of
    one user who reviewed everything are counted by many tasks, and none are left out. Counts
    are summed in each task before they are shuffled.
    """
    sizes = visits.groupBy("user_id").agg(F.ceil(F.count("*") / block).cast("int").alias("n"))
    blocks = visits.join(sizes, "user_id").groupBy(
        "user_id", "n", F.pmod(F.xxhash64("scenic_id"), "n").cast("int").alias("own")).agg(F.collect_list("scenic_id").alias("ids"))
    left = blocks.select("user_id", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("n") - 1)).alias("j"), F.col("ids").alias("one"))
    right = blocks.select("user_id", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"), F.col("ids").alias("other"))
    # Blocks are small and their pairs many. With a number given, Spark doesn't put them together into a few tasks.
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = [side.repartition(tasks, "user_id", "i", "j") for side in (left, right)]
    pairs = left.join(right.hint("merge"), ["user_id", "i", "j"]).select("i", "j", F.explode("one").alias("x"), "other") \
        .select("i", "j", "x", F.explode("other").alias("y")).where("i < j OR x < y")
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("shared"))


def companions(facts: DataFrame, k: int = 10) -> DataFrame:
    """For each attraction the ``k`` others that most of its reviewers also reviewed, those with
    fewer reviewers first where that is equal: ``scenic_id``, ``rank``, ``companion_id``, ``shared``
    and ``travellers``, the companion's own number of reviewers."""
    visits = visited_attractions(facts)
    travellers = visits.groupBy("scenic_id").agg(F.count("*").alias("travellers"))
    # Each attraction brings its number along: there are far fewer visits than pairs to join it to.
    pairs = shared_reviewers(visits.join(travellers, "scenic_id").select("user_id", F.struct("scenic_id", "travellers").alias("scenic_id")))
    both = pairs.select("shared", F.explode(F.array(*[
        F.struct(F.col(one)["scenic_id"].alias("scenic_id"), F.col(other)["scenic_id"].alias("companion_id"), F.col(other)["travellers"].alias("travellers"))
        for one, other in (("a", "b"), ("b", "a"))])).alias("p"))
    order = Window.partitionBy("scenic_id").orderBy(F.desc("shared"), "travellers", "companion_id")
    return both.select("p.*", "shared") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("scenic_id", "rank", "companion_id", "shared", "travellers")


def recommendations(facts: DataFrame, companions: DataFrame, n: int = 10) -> DataFrame:
    """For each user the ``n`` attractions they haven't reviewed that share most reviewers with
    those they have: ``user_id``, ``rank``, ``scenic_id`` and ``score``, the sum of ``shared``."""
    visits = visited_attractions(facts)
    near = visits.join(companions.select("scenic_id", "companion_id", "shared"), "scenic_id")
    scores = near.groupBy("user_id", F.col("companion_id").alias("scenic_id")).agg(F.sum("shared").alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "scenic_id")
    return scores.join(visits, ["user_id", "scenic_id"], "left_anti") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user_id", "rank", "scenic_id", "score")


def city_flows(facts: DataFrame, spots: DataFrame, cities: DataFrame, gap_days: int = 30) -> DataFrame:
    """How many travellers move from each city to each other city.

    A user's reviews of known attractions are one trip as long as no more than ``gap_days`` times 24
    hours lie between two of them. A move leads from one review's city to that of the next review of
    the trip. ``from_city_id``, ``to_city_id``, the cities' names (NULL if unknown), ``moves`` and the
    number of ``travellers`` who made them.
    """
    stops = facts.where("user_id IS NOT NULL").join(spots.select("scenic_id", "city_id"), "scenic_id") \
        .select("user_id", "comment_time", "review_id", "city_id")
    last = F.struct(F.col("comment_time").alias("at"), "city_id")
    moves = with_earlier(stops, "user_id", ["comment_time", "review_id"], last, "last").where(
        (F.col("last.city_id") != F.col("city_id"))
        & (F.col("comment_time") <= F.col("last.at") + F.make_dt_interval(F.lit(gap_days))))
    by_user = moves.groupBy(F.col("last.city_id").alias("from_city_id"), F.col("city_id").alias("to_city_id"), "user_id").agg(F.count("*").alias("n"))
    flows = by_user.groupBy("from_city_id", "to_city_id").agg(F.sum("n").alias("moves"), F.count("*").alias("travellers"))
    for end in ("from", "to"):
        flows = flows.join(cities.select(F.col("city_id").alias(f"{end}_city_id"), F.col("city_name").alias(f"{end}_city")), f"{end}_city_id", "left")
    return flows.select("from_city_id", "to_city_id", "from_city", "to_city", "moves", "travellers")
