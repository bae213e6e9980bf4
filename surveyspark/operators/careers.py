"""How long workers stay jobless, what new jobs pay, and which areas form one labour market.

All take current jobs with a quarter number ``q`` (``sources.tables.current_jobs``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.semantics import safe_div
from .jobs import HOME, WORK
from .quantiles import exact_medians


def jobless_spells(jobs: DataFrame, last_quarter: int, longest: int = 8) -> DataFrame:
    """Share of workers still jobless after 1 to ``longest`` quarters, by the industry of the main job before.

    Spells that the last quarter cuts off count as long as they are seen. Only counts by length are added up,
    and the shares follow from them.
    """
    # the greatest struct is the main job: highest earnings, then the smaller employer id
    main = jobs.groupBy("worker_id", "q").agg(
        F.max(F.struct("earnings", (-F.col("employer_id")).alias("employer"), "industry"))["industry"].alias("industry"))
    back = F.lead("q").over(Window.partitionBy("worker_id").orderBy("q"))
    rehired = F.col("back").isNotNull()
    seen = F.when(rehired, F.col("back") - F.col("q") - 1).otherwise(last_quarter - F.col("q") - 1)
    lengths = main.withColumn("back", back).select("industry", rehired.alias("ended"), seen.alias("seen")).where("seen > 0") \
        .withColumns({"ended": F.col("ended") & (F.col("seen") <= longest), "seen": F.least("seen", F.lit(longest))}) \
        .groupBy("industry", "ended", "seen").agg(F.count(F.lit(1)).alias("n"))
    # a spell is at risk in every quarter that it is seen to last
    counts = lengths.withColumn("industry", F.explode(F.array("industry", F.lit("all")))) \
        .select("industry", "ended", "seen", "n", F.explode(F.sequence(F.lit(1), "seen")).alias("quarters")) \
        .groupBy("industry", "quarters").agg(
            F.sum("n").alias("at_risk"), F.sum(F.when(F.col("ended") & (F.col("seen") == F.col("quarters")), F.col("n"))
                                               .otherwise(0)).alias("rehired"))
    so_far = Window.partitionBy("industry").orderBy("quarters")
    return counts.select("industry", F.col("quarters").cast("int").alias("quarters"), "at_risk", "rehired",
                         F.product(1 - F.col("rehired") / F.col("at_risk")).over(so_far).alias("still_jobless"))


def new_hire_earnings(jobs: DataFrame) -> DataFrame:
    """Monthly pay in the first full quarter of new jobs, by where the worker came from."""
    job, worker = Window.partitionBy("worker_id", "employer_id").orderBy("q"), Window.partitionBy("worker_id").orderBy("q")
    held = lambda after: F.lead("q", after).over(job) == F.col("q") + after
    quarters = jobs.select((F.col("q") + 1).alias("q")).distinct()
    known = jobs.withColumns({
        "new": ~F.coalesce(F.lag("q").over(job) == F.col("q") - 1, F.lit(False)), "stays": held(1) & held(2),
        "pay": F.lead("earnings").over(job) / 3,
        "last": F.max("q").over(worker.rangeBetween(Window.unboundedPreceding, -1))})
    origin = F.when(F.col("last") == F.col("q") - 1, "other_job").when(F.col("last").isNotNull(), "jobless").otherwise("first_job")
    # one row per calendar quarter: bounded by the years that the records cover
    hires = known.where(F.col("new") & F.col("stays") & (F.col("pay") > 0)).join(F.broadcast(quarters), "q", "left_semi") \
        .select("year", "quarter", "industry", origin.alias("origin"), "pay")
    pay = exact_medians(hires, ["year", "quarter", "industry", "origin"], "pay", out="median_pay", count_col="hires")
    others = F.max(F.when(F.col("origin") == "other_job", F.col("median_pay"))).over(
        Window.partitionBy("year", "quarter", "industry"))
    return pay.withColumn("pay_ratio", safe_div(F.col("median_pay"), others))


def yearly_flows(jobs: DataFrame) -> DataFrame:
    """Jobs per year, home area and work area; jobs with an unknown area are left out."""
    return jobs.dropna(subset=[*HOME, *WORK]).groupBy("year", *HOME, *WORK).agg(F.count(F.lit(1)).alias("jobs"))


def merge_regions(home: np.ndarray, work: np.ndarray, jobs: np.ndarray, areas: int, least: tuple[int, int] = (2, 3)) -> np.ndarray:
    """Region of each of ``areas`` areas, named by its smallest area.

    As long as fewer than ``least`` of a region's residents work in it, it joins the region that it shares most jobs with.
    """
    region = np.arange(areas)
    while True:
        a, b = region[home], region[work]
        residents, inside = (np.bincount(a[at], jobs[at], areas) for at in (slice(None), a == b))
        open_ = (inside * least[1] < residents * least[0]) | (residents == 0)
        cross = a != b
        shared = pd.DataFrame({"a": np.r_[a[cross], b[cross]], "b": np.r_[b[cross], a[cross]], "jobs": np.tile(jobs[cross], 2)})
        shared = shared[open_[shared["a"]]].groupby(["a", "b"], as_index=False)["jobs"].sum()
        picks = shared.sort_values(["a", "jobs", "b"], ascending=[True, False, True]).drop_duplicates("a")
        if picks.empty:
            return region
        joined = np.arange(areas)
        while True:  # everything connected by picks takes the smallest number
            low = np.minimum(joined[picks["a"]], joined[picks["b"]])
            after = joined.copy()
            np.minimum.at(after, picks["a"].to_numpy(), low)
            np.minimum.at(after, picks["b"].to_numpy(), low)
            after = after[after]
            if (after == joined).all():
                break
            joined = after
        region = joined[region]


def commuting_regions(flows: DataFrame) -> DataFrame:
    """Economic region of every area of ``yearly_flows``, in which most residents also work.

    A year's flows are at most one row per pair of areas, however many jobs there are.
    """
    def regions(pdf: pd.DataFrame) -> pd.DataFrame:
        ends = [pdf[[f"{side}_state", f"{side}_puma"]].set_axis(["state", "puma"], axis=1) for side in ("home", "work")]
        areas = pd.concat(ends).drop_duplicates()
        areas = areas.assign(code=areas["state"] + areas["puma"]).sort_values(["code", "state"], ignore_index=True)
        at = pd.Series(areas.index, pd.MultiIndex.from_frame(areas[["state", "puma"]]))
        home, work = (at[pd.MultiIndex.from_frame(e)].to_numpy() for e in ends)
        jobs = pdf["jobs"].to_numpy()
        region = merge_regions(home, work, jobs, len(areas))
        residents = np.bincount(region[home], jobs, len(areas))
        inside = np.bincount(region[home], jobs * (region[home] == region[work]), len(areas))
        return pd.DataFrame({
            "year": pdf["year"].iloc[0], "state": areas["state"], "puma": areas["puma"], "region": areas["code"].to_numpy()[region],
            "region_areas": np.bincount(region)[region], "region_jobs": residents[region].astype(np.int64),
            "self_containment": (inside / np.maximum(residents, 1))[region]})

    return flows.groupBy("year").applyInPandas(
        regions, "year int, state string, puma string, region string, region_areas int, region_jobs long, self_containment double")


def region_flows(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Jobs per year that residents of one region hold in another."""
    for side, area in (("home", HOME), ("work", WORK)):
        flows = flows.join(regions.select("year", F.col("state").alias(area[0]), F.col("puma").alias(area[1]),
                                          F.col("region").alias(f"{side}_region")), ["year", *area])
    return flows.where("home_region <> work_region").groupBy("year", "home_region", "work_region").agg(F.sum("jobs").alias("jobs"))
