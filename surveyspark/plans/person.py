"""Person-record reports: each function reads the landed tables under ``base_dir`` and returns
the report as a lazy DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import controls
from ..operators import gaps, profiles, weighted, work
from ..operators.frame import FRAME_COLUMNS, FRAME_INPUTS, build_analysis_frame, classify
from ..sources.tables import current_households, current_persons, read_table


def person_frame(spark: SparkSession, base_dir: str, extra: Sequence[str] = (),
                 keep_rank: bool = False, ranks: bool = True) -> DataFrame:
    """Analysis frame of current persons, carrying ``extra`` person columns."""
    persons = current_persons(spark, base_dir, columns=FRAME_INPUTS + list(extra))
    return build_analysis_frame(persons, extra, keep_rank=keep_rank, ranks=ranks)


def areas_2012(spark: SparkSession, base_dir: str) -> DataFrame:
    """(state, puma, area_type) of the 2012 boundary set: a fixed-size dimension."""
    return read_table(spark, base_dir, "area_catalog").where(F.col("vintage") == 2012) \
        .select("state", "puma", "area_type")


def analysis_frame(spark, base_dir):
    return person_frame(spark, base_dir).select(*FRAME_COLUMNS)


def within_between_ratio(spark, base_dir):
    return gaps.within_between_ratio(person_frame(spark, base_dir))


def threshold_sweep(spark, base_dir):
    return gaps.threshold_sweep(person_frame(spark, base_dir))


def adjacent_segment_ratio(spark, base_dir):
    return gaps.adjacent_segment_ratio(person_frame(spark, base_dir))


def subpopulation_ratio(spark, base_dir):
    return gaps.subpopulation_ratio(person_frame(spark, base_dir))


def robustness_scoreboard(spark, base_dir):
    return gaps.robustness_scoreboard(person_frame(spark, base_dir))


def compare_outcome_metrics(spark, base_dir):
    return gaps.compare_outcome_metrics(person_frame(spark, base_dir, ["wagp"]))


def stratified_ratio(spark, base_dir):
    return gaps.stratified_ratio(person_frame(spark, base_dir), areas_2012(spark, base_dir))


def stratum_verdict(spark, base_dir):
    return gaps.stratum_verdict(stratified_ratio(spark, base_dir))


def group_profile(spark, base_dir):
    return profiles.group_profile(person_frame(spark, base_dir, ranks=False))


def level_by_group_counts(spark, base_dir):
    return profiles.level_by_group_counts(person_frame(spark, base_dir))


def high_achiever_comparison(spark, base_dir):
    return profiles.high_achiever_comparison(person_frame(spark, base_dir))


def approx_income_deciles(spark, base_dir):
    return profiles.approx_income_deciles(person_frame(spark, base_dir, ranks=False))


def intensity_distribution(spark, base_dir):
    return profiles.intensity_distribution(person_frame(spark, base_dir, ["wkhp"]))


def degree_field_premium(spark, base_dir):
    return profiles.degree_field_premium(person_frame(spark, base_dir, ["fod1p"], ranks=False))


def stem_field_share(spark, base_dir):
    return profiles.stem_field_share(person_frame(spark, base_dir, ["fod1p"], ranks=False))


def disability_rate_and_gap(spark, base_dir):
    return profiles.disability_rate_and_gap(person_frame(spark, base_dir, ["dis"]))


def immigrant_generation_gap(spark, base_dir):
    return profiles.immigrant_generation_gap(person_frame(spark, base_dir, ["cit"]))


def language_band_medians(spark, base_dir):
    return profiles.language_band_medians(person_frame(spark, base_dir, ["lanx", "eng"], ranks=False))


def ownership_and_value_bands(spark, base_dir):
    return profiles.ownership_and_value_bands(person_frame(spark, base_dir, ["ten", "valp"]))


def same_occupation_range(spark, base_dir):
    return profiles.same_occupation_range(person_frame(spark, base_dir, ["occp", "wagp", "wkhp"], ranks=False))


def indicator_profile(spark, base_dir):
    return profiles.indicator_profile(person_frame(spark, base_dir))


def cells_by_family_structure(spark, base_dir):
    return profiles.cells_by_family_structure(person_frame(spark, base_dir, ranks=False))


def frame_summary(spark, base_dir):
    return profiles.frame_summary(person_frame(spark, base_dir, ranks=False))


def sample_adequacy(spark, base_dir):
    return profiles.sample_adequacy(person_frame(spark, base_dir))


def weighted_trend_cells(spark, base_dir):
    return profiles.weighted_trend_cells(person_frame(spark, base_dir, ["pwgtp"]))


def named_group_gaps(spark, base_dir):
    return profiles.named_group_gaps(person_frame(spark, base_dir, ["pwgtp"]))


def trim_sweep(spark, base_dir):
    return gaps.trim_sweep(person_frame(spark, base_dir, keep_rank=True))


def sector_adjusted_ratio(spark, base_dir):
    return gaps.sector_adjusted_ratio(person_frame(spark, base_dir, ["indp"], ranks=False))


def ratio_per_sector(spark, base_dir):
    return gaps.ratio_per_sector(person_frame(spark, base_dir, ["indp"], ranks=False))


def _scored_adults(spark, base_dir):
    from ..operators.compliance import COMPLIANCE_INPUTS, adult_compliance
    return adult_compliance(current_persons(spark, base_dir, COMPLIANCE_INPUTS))


def compliance_score(spark, base_dir):
    from ..operators.compliance import COMPLIANCE_INPUTS, compliance_score as score
    return score(current_persons(spark, base_dir, COMPLIANCE_INPUTS))


def compliance_by_demographics(spark, base_dir):
    from ..operators.compliance import COMPLIANCE_INPUTS, compliance_by_demographics as by_demo
    return by_demo(current_persons(spark, base_dir, COMPLIANCE_INPUTS))


def composite_success(spark, base_dir):
    from ..operators.compliance import COMPLIANCE_INPUTS, composite_success as comp
    return comp(current_persons(spark, base_dir, COMPLIANCE_INPUTS))


def ols_compare(spark, base_dir):
    from ..operators.models import ols_compare as fit
    return fit(_scored_adults(spark, base_dir))


def ols_interaction(spark, base_dir):
    from ..operators.models import ols_interaction as fit
    return fit(_scored_adults(spark, base_dir))


def anova_oneway(spark, base_dir):
    from ..operators.models import anova_oneway as test
    return test(person_frame(spark, base_dir))


def chi_square_independence(spark, base_dir):
    from ..operators.models import chi_square_independence as test
    return test(person_frame(spark, base_dir))


def effect_sizes(spark, base_dir):
    from ..operators.models import effect_sizes as es
    return es(person_frame(spark, base_dir))


def bootstrap_ratio_ci(spark, base_dir, replicates: int = 1000, seed: int = 42):
    from ..operators.resample import bootstrap_ratio_ci as boot
    return boot(person_frame(spark, base_dir), replicates=replicates, seed=seed)


def inject_missing(spark, base_dir, seed: int = 7):
    from ..operators.impute import inject_missing as mask
    return mask(person_frame(spark, base_dir), seed=seed).drop("agep")


def impute_chained_pmm(spark, base_dir, seed: int = 11):
    from ..operators.impute import impute_chained_pmm as pmm, inject_missing as mask
    return pmm(mask(person_frame(spark, base_dir)), seed=seed)


def pooled_imputation_ratio(spark, base_dir):
    from ..operators.impute import pooled_imputation_ratio as pooled
    return pooled(impute_chained_pmm(spark, base_dir))


def matched_ratio(spark, base_dir, seed: int = 5):
    from ..operators.match import matched_ratio as match
    return match(person_frame(spark, base_dir, ["occp"], ranks=False), seed=seed)


def adjustment_before_after(spark, base_dir):
    return gaps.adjustment_before_after(person_frame(spark, base_dir, ["indp"]))


def selection_strata_ratio(spark, base_dir):
    return gaps.selection_strata_ratio(person_frame(spark, base_dir, ["yoep", "cit", "ten", "veh", "wkhp"]))


def weighted_group_rates(spark, base_dir):
    """Group profile of the population: every person counts with their weight."""
    return weighted.weighted_group_rates(person_frame(spark, base_dir, ["pwgtp"], ranks=False))


def replicate_weight_ratio_se(spark, base_dir):
    """Weighted within/between ratio per year with its standard error."""
    return weighted.replicate_weight_ratio_se(classify(person_frame(spark, base_dir)),
                                              current_households(spark, base_dir, ["wgtp", "rep_weights"]))


def industry_wage_premium(spark, base_dir):
    """Median wage of each industry sector against the overall median."""
    return work.industry_wage_premium(
        current_persons(spark, base_dir, ["year", "agep", "wagp", "rac1p", "hisp", "indp"]))


def occupation_controlled_ratio(spark, base_dir):
    """Within/between ratio among people of the same major occupation."""
    return work.occupation_controlled_ratio(classify(person_frame(spark, base_dir, ["occp"])))


def wage_gap_decomposition(spark, base_dir):
    """Wage gaps between groups, split into different cells and different pay within cells."""
    return work.wage_gap_decomposition(person_frame(spark, base_dir, ["occp", "wagp", "pwgtp"], ranks=False))


def demographic_controls(spark, base_dir, maps=None):
    """Control categories of every current person; ``maps`` replaces the recode maps."""
    persons = current_persons(spark, base_dir, None if maps else ["year", "hisp", "rac1p", "povpip", "lanx", "eng", "agep"])
    return controls.demographic_controls(persons, maps)
