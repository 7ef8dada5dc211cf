"""Groups of people who can all reach each other along friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.network.ties import listings, people
from linkstats.session import new_folder, placed, written


def better_leaders(links: DataFrame, changed: DataFrame, leaders: DataFrame) -> DataFrame:
    """``id, leader`` of everyone to whom someone among ``changed`` who lists them offers a higher leader than they have."""
    offered = links.join(changed.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(F.max("leader").alias("offer"))
    return offered.join(leaders, "id").where("offer > leader").select("id", F.col("offer").alias("leader"))


class _Search:
    """The listings among people whose group is not known yet, and the steps that find groups in them."""

    def __init__(self, links: DataFrame, folder: str) -> None:
        self.folder, self.number = folder, 0
        self.links = self.keep(links)

    def keep(self, df: DataFrame) -> DataFrame:
        self.number += 1
        return written(df, f"{self.folder}/{self.number}")

    def trim(self) -> None:
        """Drop people whom nobody lists or who list nobody, until all that are left have both: they are alone."""
        while not (alone := self.keep(self.one_sided())).isEmpty():
            links = self.links
            for end in "ab":
                links = links.join(alone.select(F.col("id").alias(end)), end, "left_anti")
            self.links = self.keep(links)

    def one_sided(self) -> DataFrame:
        """``id`` of everyone who only lists or is only listed: soon few, whom Spark sends to the listings."""
        ends = self.links.select(F.col("a").alias("id"), F.lit(1).alias("lists")).unionAll(self.links.select("b", F.lit(0)))
        return ends.groupBy("id").agg(F.min("lists").alias("least"), F.max("lists").alias("most")).where("least = most").select("id")

    def leaders(self) -> DataFrame:
        """``id`` and ``leader``: the best connected of all people who reach them.

        Only people whose leader changed pass it on in the next round.
        """
        ends = self.links.select(F.col("a").alias("id"), F.lit(1).alias("lists")).unionAll(self.links.select("b", F.lit(0)))
        rank = F.least(F.sum("lists"), F.count("*") - F.sum("lists"))
        own = ends.groupBy("id").agg(rank.alias("rank")).select("id", F.struct("rank", "id").alias("leader"))
        leaders = changed = self.keep(own)
        links = placed(self.links, "a")
        while not changed.isEmpty():
            changed = self.keep(better_leaders(links, changed, leaders))
            known = leaders.join(changed.withColumnRenamed("leader", "better"), "id", "left")
            leaders = self.keep(known.select("id", F.coalesce("better", "leader").alias("leader")))
        links.unpersist()
        return leaders.select("id", F.col("leader.id").alias("leader"))

    def groups(self) -> DataFrame:
        """``id`` and ``leader`` of everyone who also reaches their leader; listings that can lead to no further group go."""
        leaders = self.leaders()
        a, b = leaders.toDF("a", "leader"), leaders.toDF("b", "b_leader")
        inside = self.keep(self.links.join(a, "a").join(b, "b").where("leader = b_leader").select("a", "b", "leader"))
        back = placed(inside, "b")
        found = new = self.keep(leaders.where("id = leader"))
        while not new.isEmpty():
            reaching = back.join(new.select(F.col("id").alias("b")), "b").select(F.col("a").alias("id"), "leader").distinct()
            new = self.keep(reaching.join(found, "id", "left_anti"))
            found = found.unionAll(new)
            if self.number % 16 == 0:  # so that the plan stays short on long chains
                found = self.keep(found)
        back.unpersist()
        found = self.keep(found)
        for end in "ab":
            inside = inside.join(found.select(F.col("id").alias(end)), end, "left_anti")
        self.links = self.keep(inside.select("a", "b"))
        return found.select("id", "leader")


def mutual_reach_groups(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per person ``id``: the lowest ID ``group_id`` among those who reach them and whom they reach, and ``n_members``.

    A person reaches whomever a chain of listings leads to. Each round hands
    every person the best connected person who reaches them; those who reach
    that one in turn are a group, and no other group spans people with
    different leaders. The best connected person's group, usually by far the
    largest, is found in the first round, and what is left soon falls apart.
    """
    folder = new_folder(profiles.sparkSession, "groups")
    search = _Search(listings(friendships), folder)
    found = people(profiles, friendships).select("id", F.lit(None).cast("bigint").alias("leader"))
    search.trim()
    while not search.links.isEmpty():
        found = found.unionByName(search.groups())
        search.trim()
    led = found.groupBy("id").agg(F.coalesce(F.max("leader"), F.col("id")).alias("leader"))
    led = search.keep(led)
    groups = led.groupBy("leader").agg(F.min("id").alias("group_id"), F.count("*").alias("n_members"))
    return led.join(groups, "leader").select("id", "group_id", "n_members")
