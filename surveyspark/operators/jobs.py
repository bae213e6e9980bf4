"""Commuting, workforce, job-change and establishment figures from quarterly job records.

All take current jobs with a quarter number ``q`` (``sources.tables.current_jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.semantics import safe_div
from .quantiles import MedianOf, agg_with_medians

HOME, WORK = ["home_state", "home_puma"], ["work_state", "work_puma"]


def origin_destination(jobs: DataFrame) -> DataFrame:
    """Jobs per quarter, home area and work area; jobs with an unknown area are left out."""
    return jobs.dropna(subset=[*HOME, *WORK]).groupBy("year", "quarter", *HOME, *WORK).agg(F.count(F.lit(1)).alias("jobs"))


def commuting_flows(flows: DataFrame) -> DataFrame:
    """Inflow, outflow and self-containment of every area of an origin-destination table."""
    none, jobs = F.lit(0).cast("long"), F.col("jobs")
    same = (F.col("home_state") == F.col("work_state")) & (F.col("home_puma") == F.col("work_puma"))

    def side(area: list[str], resident, local, both):
        return F.struct(F.col(area[0]).alias("state"), F.col(area[1]).alias("puma"), resident.alias("resident"),
                        local.alias("local"), both.alias("both"))
    sides = F.array(side(HOME, jobs, none, F.when(same, jobs).otherwise(none)), side(WORK, none, jobs, none))
    areas = flows.select("year", "quarter", F.inline(sides)).groupBy("year", "quarter", "state", "puma").agg(
        F.sum("resident").alias("resident_jobs"), F.sum("local").alias("local_jobs"), F.sum("both").alias("live_and_work"))
    return areas.withColumns({
        "inflow": F.col("local_jobs") - F.col("live_and_work"), "outflow": F.col("resident_jobs") - F.col("live_and_work"),
        "self_containment": safe_div(F.col("live_and_work"), F.col("resident_jobs"))})


def job_to_job_flows(jobs: DataFrame) -> DataFrame:
    """Workers whose main job changes employer from one quarter to the next, by industry.

    The new pay is that of the quarter after the move, since a first quarter is often partial.
    """
    job = Window.partitionBy("worker_id", "employer_id").orderBy("q")
    later = F.when(F.lead("q").over(job) == F.col("q") + 1, F.lead("earnings").over(job))
    # the greatest struct is the main job: highest earnings, then the smaller employer id
    main = jobs.withColumn("later", later).groupBy("worker_id", "year", "quarter", "q").agg(F.max(F.struct(
        "earnings", (-F.col("employer_id")).alias("employer"), "industry", *WORK, "later")).alias("new"))
    old = F.lag(F.struct("q", "new")).over(Window.partitionBy("worker_id").orderBy("q"))
    moves = main.withColumn("last", old) \
        .where((F.col("last.q") == F.col("q") - 1) & (F.col("last.new.employer") != F.col("new.employer"))) \
        .select("year", "quarter", "q", F.col("last.new").alias("old"), "new") \
        .withColumns({"from_industry": F.col("old.industry"), "to_industry": F.col("new.industry")})
    pay = F.when(F.col("old.earnings") > 0, (F.col("new.later") / F.col("old.earnings") - 1) * 100)
    moved_area = (F.col("old.work_state") != F.col("new.work_state")) | (F.col("old.work_puma") != F.col("new.work_puma"))
    known = F.concat("old.work_state", "old.work_puma", "new.work_state", "new.work_puma").isNotNull()
    flows = agg_with_medians(moves, ["year", "quarter", "q", "from_industry", "to_industry"],
                             F.count(F.lit(1)).alias("moves"), F.count_if(known & moved_area).alias("area_changes"),
                             MedianOf(pay, "pay_change_pct"))
    before = main.groupBy((F.col("q") + 1).alias("q"), F.col("new.industry").alias("from_industry")) \
        .agg(F.count(F.lit(1)).alias("workers"))
    return flows.join(before, ["q", "from_industry"]).select(
        "year", "quarter", "from_industry", "to_industry", "moves", (F.col("moves") / F.col("workers")).alias("move_rate"),
        "area_changes", "pay_change_pct")


# smallest number of jobs of each establishment size class
SIZE_CLASSES = [1, 5, 10, 20, 50, 100, 250, 500, 1000]


def size_class(jobs: F.Column, bounds: list[int] = SIZE_CLASSES) -> F.Column:
    out = F.when(jobs >= bounds[-1], f"{bounds[-1]}+")
    for low, above in reversed(list(zip(bounds, bounds[1:]))):
        out = out.when(jobs >= low, f"{low}-{above - 1}")
    return out


def establishment_dynamics(jobs: DataFrame) -> DataFrame:
    """Establishments (an employer's workplaces in one area and industry) by size in the first quarter of
    each year, with the change of their industry's jobs from the year before."""
    sizes = jobs.where(F.col("quarter") == 1).dropna(subset=WORK) \
        .groupBy("year", "employer_id", "industry", *WORK).agg(F.count(F.lit(1)).alias("size"))
    classes = sizes.groupBy("year", "industry", size_class(F.col("size")).alias("size_class")).agg(
        F.count(F.lit(1)).alias("establishments"), F.sum("size").alias("jobs"))
    industry = Window.partitionBy("industry").orderBy("year")
    change = (F.col("industry_jobs") / F.max("industry_jobs").over(industry.rangeBetween(-1, -1)) - 1) * 100
    trend = F.when(F.col("change_pct") > 0, "growing").when(F.col("change_pct") < 0, "declining") \
        .when(F.col("change_pct") == 0, "flat")
    return classes.withColumn("industry_jobs", F.sum("jobs").over(industry.rangeBetween(0, 0))) \
        .withColumn("change_pct", change).withColumn("trend", trend)


BREAKDOWNS = ["industry", "age_band", "education"]


def workforce_indicators(jobs: DataFrame) -> DataFrame:
    """Employment, hires, separations, job creation and destruction and monthly earnings by state, for
    the quarters that have a quarter before and after them."""
    job = Window.partitionBy("worker_id", "employer_id").orderBy("q")
    held = jobs.withColumns({
        "before": F.coalesce(F.lag("q").over(job) == F.col("q") - 1, F.lit(False)).cast("long"),
        "after": F.coalesce(F.lead("q").over(job) == F.col("q") + 1, F.lit(False)).cast("long")})
    # one row per calendar quarter: bounded by the years that the records cover
    quarters = jobs.select("q").distinct()
    inner = quarters.select(F.explode(F.array(F.col("q") - 1, F.col("q"), F.col("q") + 1)).alias("q")) \
        .groupBy("q").count().where("count = 3").select("q")
    category = F.array(F.struct(F.lit("all").alias("breakdown"), F.lit("all").alias("category")), *[
        F.struct(F.lit(c).alias("breakdown"), F.coalesce(c, F.lit("Unknown")).alias("category")) for c in BREAKDOWNS])
    keys = ["year", "quarter", "state", "breakdown", "category"]
    stayed = F.when((F.col("before") == 1) & (F.col("after") == 1), F.col("earnings") / 3)
    employers = held.join(F.broadcast(inner), "q", "left_semi") \
        .select("year", "quarter", F.coalesce("work_state", F.lit("Unknown")).alias("state"), F.inline(category),
                "employer_id", "before", "after", stayed.alias("pay")) \
        .groupBy(*keys, "employer_id").agg(
            F.count(F.lit(1)).alias("jobs"), F.sum("before").alias("before"), F.sum("after").alias("after"),
            F.sum("pay").alias("pay"), F.count("pay").alias("paid"))
    net = F.col("after") - F.col("before")
    return employers.groupBy(*keys).agg(
        F.sum("before").alias("employment"), F.sum(F.col("jobs") - F.col("before")).alias("hires"),
        F.sum(F.col("jobs") - F.col("after")).alias("separations"),
        F.sum(F.greatest(net, F.lit(0))).alias("job_creation"), F.sum(F.greatest(-net, F.lit(0))).alias("job_destruction"),
        safe_div(F.sum("pay"), F.sum("paid")).alias("monthly_earnings"))
