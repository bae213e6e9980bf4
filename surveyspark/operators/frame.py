"""The eligible working-age analysis frame and achievement-level classification.

``build_analysis_frame`` recodes current person rows (group, education, flags, per-capita
income), applies the eligibility rules, and ranks per-capita income per year into deciles and
quintiles with the distributed exact ntile (ties broken by serialno, sporder).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.recode import GROUP_DEFAULT, education_code, group_label
from ..functions.semantics import flag, flag_or_zero, right_closed_band, safe_div
from .ranking import rank_within

FRAME_COLUMNS = [
    "serialno", "sporder", "year", "state", "puma", "agep", "group_label", "edu", "has_bachelors",
    "has_graduate", "age_band", "is_married", "never_married", "full_time", "children_at_home",
    "per_capita_income", "income_decile", "income_quintile",
]
RANK_COLUMNS = ["income_decile", "income_quintile"]
# person columns the recodes read
FRAME_INPUTS = ["year", "state", "puma", "agep", "rac1p", "hisp", "schl", "mar", "wkhp", "hht",
                "np", "hincp"]
AGE_BREAKS = [0, 25, 35, 45, 55, 65]
TIE_BREAK = ["serialno", "sporder"]
# survey years are four-digit calendar years: an upper bound on distinct year values
MAX_YEARS = 1000


def recode_persons(persons: DataFrame) -> DataFrame:
    """Add the frame's derived columns to person rows (no filtering)."""
    edu = education_code("schl")
    hht, np_ = F.col("hht"), F.col("np")
    kids = ((hht.isin("1", "2") & (np_ >= 3)) | (hht.isin("3", "4") & (np_ >= 2)))
    return persons.withColumns({
        "group_label": group_label(),
        "edu": edu,
    }).withColumns({
        "has_bachelors": flag(F.col("edu") >= 21),
        "has_graduate": flag(F.col("edu") >= 22),
        "age_band": right_closed_band("agep", AGE_BREAKS),
        "is_married": flag(F.col("mar") == "1"),
        "never_married": flag(F.col("mar") == "5"),
        "full_time": flag(F.col("wkhp") >= 35),
        "children_at_home": flag_or_zero(kids),
        "per_capita_income": safe_div(F.col("hincp"), np_),
    })


def eligible(df: DataFrame) -> DataFrame:
    pci = F.col("per_capita_income")
    return df.where(F.col("agep").between(25, 65) & (F.col("group_label") != GROUP_DEFAULT)
                    & F.col("edu").isNotNull() & (pci > 0) & (pci < 500000))


def build_analysis_frame(persons: DataFrame, extra: Sequence[str] = (), keep_rank: bool = False,
                         ranks: bool = True) -> DataFrame:
    """Analysis frame from current person rows.

    ``extra`` person columns are carried along for reports that need them (column pruning keeps
    the scan to what is used). ``keep_rank`` keeps the per-year 0-based income rank ``_rank``
    and year size ``_n`` for exact quantiles. Without ``ranks`` the frame has no deciles and
    quintiles, and nothing is put in order.
    """
    base = eligible(recode_persons(persons))
    if not ranks:
        return base.select(*[c for c in FRAME_COLUMNS if c not in RANK_COLUMNS],
                           *[c for c in extra if c not in FRAME_COLUMNS])
    ranked = rank_within(base, ["year"], ["per_capita_income", *TIE_BREAK],
                         tiles={"income_decile": 10, "income_quintile": 5},
                         rank_col="_rank" if keep_rank else None, count_col="_n" if keep_rank else None,
                         max_groups=MAX_YEARS)
    cols = FRAME_COLUMNS + [c for c in extra if c not in FRAME_COLUMNS]
    if keep_rank:
        cols += ["_rank", "_n"]
    return ranked.select(*cols)


def add_deciles(df: DataFrame, value: str, partition: Sequence[str] = ("year",),
                decile_col: str = "decile", quintile_col: str | None = None,
                groups_per_year: int = 1) -> DataFrame:
    """Re-rank ``value`` into deciles (and optionally quintiles) within ``partition``.

    ``groups_per_year`` bounds how many ``partition`` values share one year.
    """
    tiles = {decile_col: 10}
    if quintile_col:
        tiles[quintile_col] = 5
    return rank_within(df, list(partition), [value, *TIE_BREAK], tiles=tiles,
                       rank_col=None, count_col=None, max_groups=MAX_YEARS * groups_per_year)


def level_of(cred: Column, decile: Column, hi: int = 7, lo: int = 4) -> Column:
    """'high' (credential and decile >= hi), 'low' (no credential and decile <= lo), else NULL."""
    return F.when((cred == 1) & (decile >= hi), F.lit("high")) \
        .when((cred == 0) & (decile <= lo), F.lit("low"))


def classify(frame: DataFrame, decile_col: str = "income_decile", cred_col: str = "has_bachelors",
             hi: int = 7, lo: int = 4, ages: tuple[int, int] | None = (30, 50)) -> DataFrame:
    """Core-age rows classified high or low; other rows are dropped."""
    df = frame if ages is None else frame.where(F.col("agep").between(*ages))
    df = df.withColumn("level", level_of(F.col(cred_col), F.col(decile_col), hi, lo))
    return df.where(F.col("level").isNotNull())
