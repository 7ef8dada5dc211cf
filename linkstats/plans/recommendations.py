"""Which pages to recommend to each visitor, judged on what they opened afterwards.

Pages of people whom the visitor lists come first, then all others; within both,
pages that drew more visitors come first. Only what happened up to some time, the
*cut*, decides. The accesses after it tell how many recommendations were opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.plans.forecast import CUT
from linkstats.session import new_folder, report_measures, written

#: Places in the ranking are looked at in blocks, so that someone who has opened nearly every page fills no single task.
BLOCK = 4096

#: Someone who knows more pages than this gets a limit of their own to the places that matter to them; all others share one.
MANY = 1000

RANKINGS = {"by_visitors": "n_visitors", "by_accesses": "n_accesses"}


def ranked_pages(pages: DataFrame, measure: str, folder: str) -> DataFrame:
    """``page_id`` and its ``place``, counted from 0, with the highest ``measure`` first and ties to the lower ID.

    Spark sorts the pages into ranges. Only the ranges' sizes are added up in one place.
    """
    in_order = pages.orderBy(F.desc(measure), "page_id").select("page_id", F.monotonically_increasing_id().alias("row"))
    in_order = written(in_order.select("page_id", F.shiftright("row", 33).alias("range"), F.col("row").bitwiseAND((1 << 33) - 1).alias("row")), folder)
    sizes = in_order.groupBy("range").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return in_order.join(sizes.select("range", before.alias("before")), "range").select("page_id", (F.col("before") + F.col("row")).alias("place"))


def first_free_places(wanted: DataFrame, taken: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each ``by_who`` the first ``n_wanted`` places, from 0 up, that are not among those ``taken`` by them.

    Returns what else is in ``wanted``, ``nth`` (from 0) and ``place``. The nth free place is n plus
    the number of taken places that have at most n free ones before them, so no
    list of free places is ever made.
    """
    taken = taken.withColumn("block", F.floor(F.col("place") / block))
    upwards = Window.partitionBy("by_who").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = taken.groupBy("by_who", "block").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(upwards), F.lit(0)))
    near = blocks.join(wanted, "by_who").where(F.col("block") * block - F.col("before") < F.col("n_wanted"))
    within = Window.partitionBy("by_who", "block").orderBy("place")
    free_before = F.col("place") - F.col("before") - F.row_number().over(within) + 1
    skipped = taken.join(near, ["by_who", "block"]).select("by_who", "n_wanted", free_before.alias("free")).where("free < n_wanted")
    # At most n_wanted rows for each visitor from here on.
    skipped = skipped.groupBy("by_who", "free").agg(F.count("*").alias("n")).groupBy("by_who").agg(F.collect_list(F.struct("free", "n")).alias("skipped"))
    each = wanted.where("n_wanted > 0").join(skipped, "by_who", "left").withColumn("nth", F.explode(F.expr("sequence(0L, n_wanted - 1L)")))
    jumped = F.expr("aggregate(coalesce(skipped, array()), 0L, (sum, s) -> sum + if(s.free <= nth, s.n, 0L))")
    return each.withColumn("place", F.col("nth") + jumped).drop("n_wanted", "skipped")


def _placed(known: DataFrame, wanted: DataFrame, ranked: dict[str, DataFrame], k: int) -> DataFrame:
    """``known`` pages with their place in each ranking, as far as they can matter.

    Those are the ones that may be recommended, and those among the first places: whoever
    knows n pages finds k others among the first n + k. ``reach`` is the place where that ends.
    """
    places = None
    for name, pages in ranked.items():
        pages = pages.withColumnRenamed("place", name)
        places = pages if places is None else places.join(pages, "page_id")
    many = wanted.where(F.col("n_known") > MANY).select("by_who", "n_known")
    found = known.join(places, "page_id").join(many, "by_who", "left").withColumn("reach", F.coalesce("n_known", F.lit(MANY)) + k)
    return found.where(~F.col("barred") | (F.least(*ranked) < F.col("reach"))).drop("n_known")


def _others(placed: DataFrame, wanted: DataFrame, ranked: DataFrame, name: str, folder: str) -> DataFrame:
    """The first pages by the ranking ``name`` that each visitor doesn't know, after the ``n_listed`` ones that they list."""
    taken = placed.where(F.col(name) < F.col("reach")).select("by_who", F.col(name).alias("place"))
    free = written(first_free_places(wanted.select("by_who", "n_listed", "n_wanted"), taken), f"{folder}/free")
    # Most visitors get the same few pages, so these are looked up first.
    pages = written(ranked.join(free.select("place").distinct(), "place"), f"{folder}/pages")
    return free.join(pages, "place").select("by_who", (F.col("n_listed") + F.col("nth") + 1).cast("int").alias("position"), "page_id")


def page_recommendations(access_log: DataFrame, friendships: DataFrame, k: int = 8, cut: int = CUT, folder: str | None = None) -> DataFrame:
    """``k`` pages for everyone who came up to ``cut``, best first, that they had not opened by then.

    Returns ``by_who``, ``position`` from 1, ``page_id``, and whether the visitor
    ``opened`` it after the cut. Nobody is recommended their own page. There are
    fewer than ``k`` rows only where fewer pages are left. Accesses without a time
    are left out, and repeated rows change nothing but a page's accesses.

    How many recommendations were opened, and how many would have been had the pages
    with most accesses come first, is written to ``quality`` in ``folder`` (a new one if none is given) and logged.
    """
    folder = folder or new_folder(access_log.sparkSession, "recommendations")
    later = F.col("access_time") > cut
    visits = access_log.where("access_time IS NOT NULL").select("by_who", F.col("what_page").alias("page_id"), later.alias("later"), F.lit(False).alias("listed"))
    listings = friendships.select("person_id", "friend_id", F.lit(None).cast("boolean"), F.lit(True))
    pairs = visits.unionAll(listings).groupBy("by_who", "page_id")
    pairs = written(pairs.agg(F.count_if(~F.col("later")).alias("n"), F.coalesce(F.bool_or("later"), F.lit(False)).alias("opened"), F.bool_or("listed").alias("listed")), f"{folder}/pairs")

    counted = pairs.where("n > 0 OR listed").groupBy("page_id")
    pages = written(counted.agg(F.count_if(F.col("n") > 0).alias("n_visitors"), F.sum("n").alias("n_accesses")), f"{folder}/pages")
    ranked = {name: ranked_pages(pages, measure, f"{folder}/{name}/ranked") for name, measure in RANKINGS.items()}

    known = pairs.where("(n > 0 OR listed) AND by_who <> page_id").select("by_who", "page_id", (F.col("n") > 0).alias("barred"))
    visitors = pairs.where("n > 0 OR listed").groupBy("by_who").agg(F.count("*").alias("n_pages"), F.count_if(F.expr("n = 0 AND by_who <> page_id")).alias("n_new"), F.sum("n").alias("n"))
    visitors = visitors.where("n > 0 AND by_who IS NOT NULL").select("by_who", (F.col("n_pages") + 1).alias("n_known"), F.least("n_new", F.lit(k)).alias("n_listed"))
    wanted = written(visitors.withColumn("n_wanted", k - F.col("n_listed")), f"{folder}/wanted")
    own = wanted.select("by_who", F.col("by_who").alias("page_id"), F.lit(True).alias("barred"))
    placed = written(_placed(known.unionAll(own), wanted, ranked, k), f"{folder}/placed")

    positions = {name: F.row_number().over(Window.partitionBy("by_who").orderBy(name)) for name in ranked}
    listed = placed.where("NOT barred").join(wanted.select("by_who"), "by_who").select("by_who", "page_id", *(place.alias(name) for name, place in positions.items()))
    listed = written(listed.where(F.least(*ranked) <= k), f"{folder}/listed")

    found = None
    for name in ranked:
        first = listed.where(F.col(name) <= k).select("by_who", F.col(name).alias("position"), "page_id")
        both = first.unionAll(_others(placed, wanted, ranked[name], name, f"{folder}/{name}")).withColumn("ranking", F.lit(name))
        found = both if found is None else found.unionAll(both)
    opened = pairs.where("n = 0 AND opened").select("by_who", "page_id", "opened")
    result = found.join(opened, ["by_who", "page_id"], "left").select("ranking", "by_who", "position", "page_id", F.coalesce("opened", F.lit(False)).alias("opened"))
    result = written(result, f"{folder}/result")
    report_measures(result.agg(*(F.count_if(F.col("opened") & (F.col("ranking") == name)).alias(name) for name in ranked)), f"{folder}/quality")
    return result.where(F.col("ranking") == "by_visitors").drop("ranking")
