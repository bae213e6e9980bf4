"""Control categories of persons, as recode maps that a caller can replace.

A map lists (condition, label) rules; the first true one names the category, and the last entry is the
label of everybody else.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .semantics import first_match, to_int

RecodeMap = tuple[Sequence[tuple[Column, str]], str]


def default_controls() -> dict[str, RecodeMap]:
    """Race and ethnicity, poverty status, English proficiency and age category."""
    hisp, race, eng = to_int("hisp"), to_int("rac1p"), to_int("eng")
    poverty, age = F.col("povpip"), F.col("agep")
    return {
        "race_ethnicity": ([
            (hisp.between(2, 24), "Hispanic/Latino"),
            ((hisp == 1) & (race == 1), "Non-Hispanic White"),
            ((hisp == 1) & (race == 2), "Non-Hispanic Black"),
            ((hisp == 1) & (race == 6), "Non-Hispanic Asian")], "Other/Multiple Race"),
        "poverty_status": ([
            (poverty < 100, "Below Poverty Line (<100%)"),
            (poverty < 200, "Low Income (100-199%)"),
            (poverty < 400, "Middle Income (200-399%)"),
            (poverty >= 400, "High Income (400%+)")], "Income Not Determined"),
        "english_proficiency": ([
            (to_int("lanx") == 2, "English Only"),
            (eng == 1, "English Very Well"),
            (eng == 2, "English Well"),
            (eng.isin(3, 4), "English Not Well/Not at All")], "Not Applicable/Unknown"),
        "age_category": ([
            (age < 18, "Under 18 (Minors)"),
            (age < 25, "Young Adults (18-24)"),
            (age < 35, "Adults (25-34)"),
            (age < 50, "Middle Age (35-49)"),
            (age < 65, "Older Adults (50-64)"),
            (age >= 65, "Seniors (65+)")], "Age Unknown"),
    }


def demographic_controls(persons: DataFrame, maps: Mapping[str, RecodeMap] | None = None) -> DataFrame:
    """One category column per map for every person."""
    maps = default_controls() if maps is None else maps
    return persons.select("serialno", "sporder", "year",
                          *[first_match(rules, other).alias(name) for name, (rules, other) in maps.items()])
