"""Tables with one column per year or place, against made-up rows written out by hand."""

from surveyspark.operators import codebook
from surveyspark.operators import longitudinal as L


def test_wide_codebook_keeps_the_wanted_order(spark):
    dictionary = spark.createDataFrame([
        (2019, "X1", "Total", "PEOPLE"), (2021, "X1", "All", "People"), (2021, "X2", "Median", None),
        (2021, "X9", "Other", "Other")], "year int, name string, label string, concept string")
    wanted = spark.createDataFrame([("b", "X2", 1), ("a", "X1", 2), ("c", "X3", 3)], "id string, name string, position int")
    out = codebook.wide_codebook(dictionary, wanted, [2021, 2019])
    assert out.columns == ["id", "name", "position", "label_2019", "concept_2019", "label_2021", "concept_2021"]
    assert [tuple(r) for r in out.collect()] == [
        ("b", "X2", 1, None, None, "Median", None), ("a", "X1", 2, "Total", "PEOPLE", "All", "People"),
        ("c", "X3", 3, None, None, None, None)]


def test_wide_time_series_has_a_column_per_place_and_year(spark):
    series = spark.createDataFrame([
        ("01", 2020, "v", "People", 5.0), ("01", 2021, "v", "People", 6.0), ("02", 2021, "v", "People", 7.0),
        ("02", 2020, "w", None, 8.0), ("03", 2020, "w", None, 9.0)],
        "geoid string, year int, variable string, variable_label string, estimate double")
    out = L.wide_time_series(series, ["01", "02"], [2021, 2020])
    assert out.columns == ["variable", "variable_label", "01_2020", "01_2021", "02_2020", "02_2021"]
    assert sorted(map(tuple, out.collect())) == [("v", "People", 5.0, 6.0, None, 7.0), ("w", None, None, None, 8.0, None)]
