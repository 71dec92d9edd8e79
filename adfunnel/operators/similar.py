"""Jobs that the same users click, ranked exactly, also where some users click nearly everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def similarity(common: Column, size: Column, other: Column) -> Column:
    """Share of the users of either job that are users of both."""
    return common / (size + other - common)


def similar_jobs(job_users: DataFrame, best: int = 10, busy: int = 200) -> DataFrame:
    """The ``best`` most similar jobs of each job in ``job_users`` (distinct ``job_id`` and ``uid``), by
    the share of common users; ties go to the smaller id.

    Users of up to ``busy`` jobs list the pairs of their jobs. Those of more would list too many, so their
    jobs are grouped by which such users they have. In a group, all jobs share the same number of busy users
    with any given job, and the smallest jobs are the most similar: only ``best`` + 1 of a group can count.
    They are compared only with jobs whose busy users are many enough to beat the similar jobs
    found so far, and jobs of one group and size are compared once.
    """
    per_user = job_users.groupBy("uid").agg(F.count("*").alias("n"))
    rows = job_users.join(per_user, "uid")
    crowds = rows.where(F.col("n") > busy).groupBy("job_id").agg(F.sort_array(F.collect_set("uid")).alias("crowd"))
    jobs = (job_users.groupBy("job_id").agg(F.count("*").alias("size")).join(crowds, "job_id", "left")
            .withColumn("crowd", F.coalesce("crowd", F.array().cast("array<string>"))))
    jobs = jobs.checkpoint()

    def named(prefix: str) -> DataFrame:
        return jobs.select(*(F.col(name).alias(f"{prefix}_{name}") for name in jobs.columns))

    few = rows.where(F.col("n").between(2, busy)).select("uid", "job_id")
    pairs = (few.toDF("uid", "a_job_id").join(few.toDF("uid", "b_job_id"), "uid").where("a_job_id < b_job_id")
             .groupBy("a_job_id", "b_job_id").agg(F.count("*").alias("shared"))
             .join(named("a"), "a_job_id").join(named("b"), "b_job_id"))
    common = F.col("shared") + F.size(F.array_intersect("a_crowd", "b_crowd"))
    pairs = pairs.select("a_job_id", "b_job_id", common.alias("common_users"),
                         similarity(common, F.col("a_size"), F.col("b_size")).alias("similarity"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a_job_id").alias("job_id"), F.col("b_job_id").alias("similar_job_id")),
                                          F.struct(F.col("b_job_id").alias("job_id"), F.col("a_job_id").alias("similar_job_id"))))
                        .alias("pair"), "common_users", "similarity").select("pair.*", "common_users", "similarity")
    order = (F.desc("similarity"), "similar_job_id")
    rank = F.row_number().over(Window.partitionBy("job_id").orderBy(*order))
    near = both.withColumn("rank", rank).where(F.col("rank") <= best).checkpoint()

    # Jobs whose busy users alone could still make another job one of the most similar.
    least = near.where(F.col("rank") == best).select("job_id", F.col("similarity").alias("least"))
    open_ = (jobs.where(F.size("crowd") > 0).join(least, "job_id", "left")
             .where(F.col("least").isNull() | (F.size("crowd") / F.col("size") >= F.col("least"))))
    smallest = F.row_number().over(Window.partitionBy("crowd").orderBy("size", "job_id"))
    chosen = (jobs.where(F.size("crowd") > 0).withColumn("place", smallest).where(F.col("place") <= best + 1)
              .select(F.col("crowd").alias("other_crowd"), F.col("size").alias("other"), F.col("job_id").alias("similar_job_id")))
    mine = open_.select("crowd").distinct().select("crowd", F.explode("crowd").alias("uid"))
    others = chosen.select("other_crowd").distinct().select("other_crowd", F.explode("other_crowd").alias("uid"))
    met = mine.join(others, "uid").groupBy("crowd", "other_crowd").agg(F.count("*").alias("common_users"))
    kinds = open_.select("crowd", "size").distinct()
    ranked = (kinds.join(met, "crowd").join(chosen, "other_crowd")
              .withColumn("similarity", similarity(F.col("common_users"), F.col("size"), F.col("other")))
              .withColumn("place", F.row_number().over(Window.partitionBy("crowd", "size").orderBy(*order)))
              .where(F.col("place") <= best + 1)
              .select("crowd", "size", "similar_job_id", "common_users", "similarity"))
    by_crowd = (open_.join(ranked, ["crowd", "size"]).where("job_id <> similar_job_id")
                .select("job_id", "similar_job_id", "common_users", "similarity"))
    # A pair that also shares other users stands in both lists; its full count is the greater.
    return (near.drop("rank").unionByName(by_crowd).groupBy("job_id", "similar_job_id")
            .agg(F.max("common_users").alias("common_users"), F.max("similarity").alias("similarity"))
            .withColumn("rank", rank).where(F.col("rank") <= best)
            .select("job_id", "rank", "similar_job_id", "common_users", "similarity"))
