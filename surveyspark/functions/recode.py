"""Coded-value recodes used by the person reports, kept as data next to one rule engine.

Each recode is an ordered first-match rule list; the default label is what unmapped codes get,
so the share of rows falling to the default can be reported (see ``quality.recode_defaults``).
All comparisons are on the code text as stored (codes keep their leading zeros).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .semantics import first_match, in_set, to_int

# --- population group from race and Hispanic-origin codes -------------------------------------
# (race code, label) for non-Hispanic persons (hisp '01'); hisp '02' is Hispanic of any race
GROUP_BY_RACE_NON_HISPANIC = [
    ("1", "White (Non-Hispanic)"),
    ("2", "Black (Non-Hispanic)"),
    ("6", "Asian (Non-Hispanic)"),
]
HISPANIC_CODE = "02"
NON_HISPANIC_CODE = "01"
HISPANIC_LABEL = "Hispanic (Any Race)"
GROUP_DEFAULT = "Other"
GROUP_LABELS = [lab for _, lab in GROUP_BY_RACE_NON_HISPANIC] + [HISPANIC_LABEL]


def group_label(rac1p: str = "rac1p", hisp: str = "hisp") -> Column:
    rules = [((F.col(rac1p) == code) & (F.col(hisp) == NON_HISPANIC_CODE), lab)
             for code, lab in GROUP_BY_RACE_NON_HISPANIC]
    rules.append((F.col(hisp) == HISPANIC_CODE, HISPANIC_LABEL))
    return first_match(rules, GROUP_DEFAULT)


# --- field of first degree (4-character codes) -------------------------------------------------
def code_range(lo: int, hi: int) -> list[str]:
    """Inclusive run of 4-digit codes as text."""
    return [f"{c:04d}" for c in range(lo, hi + 1)]


# field of degree: (label, codes); checked in this order
FIELD_OF_DEGREE = [
    ("Engineering_Technology",
     code_range(2100, 2102) + code_range(2105, 2107) + ["2400", "2401"] + code_range(2408, 2410)),
    ("Computer_Information_Systems", code_range(1100, 1106)),
    ("Business_Management", code_range(5200, 5208)),
    ("Medical_Health_Sciences", ["2300", "2301"] + code_range(2303, 2310)),
    ("Biological_Physical_Sciences", code_range(2200, 2209)),
    ("Liberal_Arts_Humanities", code_range(1300, 1303) + code_range(1501, 1503) + code_range(1901, 1903)),
    ("Social_Sciences", ["1400", "1401"] + code_range(1403, 1410)),
    ("Education_Teaching", code_range(1200, 1209)),
]
NO_DEGREE_FIELD = "No_College_Degree"
FIELD_DEFAULT = "Other_College_Field"
FIELD_BASELINE = "Liberal_Arts_Humanities"
STEM_FIELDS = ["Engineering_Technology", "Computer_Information_Systems"]


def degree_field(fod1p: str = "fod1p") -> Column:
    c = F.col(fod1p)
    rules = [(c.isNull() | (c == ""), NO_DEGREE_FIELD)]
    rules += [(c.isin(codes), lab) for lab, codes in FIELD_OF_DEGREE]
    return first_match(rules, FIELD_DEFAULT)


def degree_field_mapped(fod1p: str = "fod1p") -> Column:
    """True when a present field code matches one of the named fields."""
    c = F.col(fod1p)
    return F.coalesce(c.isin([x for _, codes in FIELD_OF_DEGREE for x in codes]), F.lit(False))


# --- occupation group by the first character of the occupation code ---------------------------
OCCUPATION_BY_FIRST_DIGIT = [
    ("1", "Management_Professional"),
    ("2", "Professional_Services"),
    ("3", "Service_Occupations"),
    ("4", "Sales_Office_Admin"),
    ("5", "Production_Transportation"),
]
OCCUPATION_DEFAULT = "Other_Occupations"


def occupation_group(occp: str = "occp") -> Column:
    first = F.substring(F.col(occp), 1, 1)
    return first_match([(first == d, lab) for d, lab in OCCUPATION_BY_FIRST_DIGIT], OCCUPATION_DEFAULT)


# --- work intensity from usual hours per week --------------------------------------------------
def work_intensity(wkhp: str = "wkhp") -> Column:
    h = F.col(wkhp)
    return first_match([
        (h.isNull() | (h == 0), "Not_Working"),
        (h < 20, "Part_Time_Low"),
        (h < 35, "Part_Time_High"),
        (h < 50, "Full_Time_Standard"),
    ], "Full_Time_Intensive")


# --- citizenship -> immigrant generation ------------------------------------------------------
def immigrant_generation(cit: str = "cit") -> Column:
    c = F.col(cit)
    return first_match([
        (c.isin("1", "2"), "Native_Born"),
        (c == "4", "First_Generation_Immigrant"),
        (c == "5", "First_Generation_Non_Citizen"),
    ], "Other_Immigration_Status")


# --- language assimilation from other-language flag and English ability -----------------------
def language_band(lanx: str = "lanx", eng: str = "eng") -> Column:
    other_lang = in_set(lanx, ["2"])
    e = F.col(eng)
    return first_match([
        (other_lang & (e.isNull() | (e == "1")), "High_Assimilation"),
        (~other_lang & e.isin("1", "2"), "Medium_Assimilation"),
        (~other_lang & e.isin("3", "4"), "Low_Assimilation"),
    ], "Unknown_Assimilation")


# --- tenure and property value ----------------------------------------------------------------
def is_owner(ten: str = "ten") -> Column:
    return in_set(ten, ["1", "2"])


def property_value_band(valp: str = "valp") -> Column:
    v = F.col(valp)
    return first_match([
        (v.isNull() | (v == 0), "No_Property_Value"),
        (v < 150000, "Low_Value_Property"),
        (v < 300000, "Medium_Value_Property"),
        (v < 500000, "High_Value_Property"),
    ], "Very_High_Value_Property")


# --- birth cohort ------------------------------------------------------------------------------
def generation_cohort(birth_year: Column) -> Column:
    return first_match([
        (birth_year >= 1997, "Gen_Z_1997_Plus"),
        (birth_year >= 1981, "Millennials_1981_1996"),
        (birth_year >= 1965, "Gen_X_1965_1980"),
        (birth_year >= 1946, "Boomers_1946_1964"),
    ], "Silent_Generation_Pre_1946")


def education_pathway(edu: str = "edu") -> Column:
    e = F.col(edu)
    return first_match([
        (e == 21, "Bachelors_Degree_Standard"),
        (e >= 22, "Graduate_Professional_Degree"),
    ], "Other")


# --- poverty-income ratio band -----------------------------------------------------------------
def poverty_band(povpip: str = "povpip") -> Column:
    p = F.col(povpip)
    return first_match([
        (p.isNull(), "Unknown"),
        (p < 100, "Below_100"),
        (p < 200, "From_100_to_199"),
        (p < 400, "From_200_to_399"),
    ], "400_Plus")


def industry_sector(indp: str = "indp", missing: str | None = "None") -> Column:
    """First character of the industry code; ``missing`` for a NULL code."""
    s = F.substring(F.col(indp), 1, 1)
    return F.when(F.col(indp).isNull(), F.lit(missing)).otherwise(s) if missing is not None else s


def education_code(schl: str = "schl") -> Column:
    return to_int(schl)


# --- sample-size adequacy ----------------------------------------------------------------------
def adequacy_band(n: Column) -> Column:
    return first_match([
        (n >= 50, "Excellent - Large sample size"),
        (n >= 30, "Good - Adequate sample size"),
        (n >= 15, "Fair - Minimum acceptable size"),
    ], "Poor - Small sample size")


# --- selection-bias strata: time of entry, wealth, work hours -----------------------------------
def entry_decade(year: str = "yoep", cit: str = "cit", native: tuple[str, ...] = ("1", "2", "3")) -> Column:
    """Decade of entry such as ``1990s``; ``native`` for citizens by birth and rows without a year of entry."""
    decade = F.concat((F.floor(F.col(year) / 10) * 10).cast("string"), F.lit("s"))
    return F.when(in_set(cit, list(native)), "native").otherwise(F.coalesce(decade, F.lit("native")))


def wealth_indicators(ten: str = "ten", veh: str = "veh", owner: tuple[str, ...] = ("1", "2"), vehicles: int = 2) -> Column:
    """How many of two signs of wealth a household shows: an owned home, and at least ``vehicles`` vehicles.

    NULL without a tenure; an unknown number of vehicles counts as none.
    """
    signs = F.col(ten).isin(*owner).cast("int") + F.coalesce((F.col(veh) >= vehicles).cast("int"), F.lit(0))
    return F.concat(signs.cast("string"), F.lit(" of 2"))


def hours_band(hours: str = "wkhp", edges: tuple[int, ...] = (1, 20, 35)) -> Column:
    """Usual weekly hours as a band that starts at one of ``edges``; ``none`` below the first and for NULL."""
    names = [f"{a}-{b - 1}" for a, b in zip(edges, edges[1:])] + [f"{edges[-1]}+"]
    return first_match([(F.col(hours) >= a, name) for a, name in reversed(list(zip(edges, names)))], "none")


# --- place names ------------------------------------------------------------------------------
def short_place_name(name: str | Column, short_names) -> Column:
    """The first listed short name that the full place name contains, else the name itself."""
    n = F.col(name) if isinstance(name, str) else name
    out = n
    for s in reversed(list(short_names)):
        out = F.when(n.contains(s), F.lit(s)).otherwise(out)
    return out
