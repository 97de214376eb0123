import pytest

from shoplake.operators import cities
from tests.compare import normalize


def test_cities_get_the_spelling_of_most_rows(spark):
    # Made up for the test: case, blanks, lost and decomposed accents, a tie and a null state.
    rows = ([("SP", "São Paulo")] * 3 + [("SP", " SAO  PAULO ")] * 2 + [("SP", "São\tPaulo"), ("SP", None)]
            + [("RJ", "sao paulo"), ("RJ", "são paulo"), (None, "Sao Paulo"), ("SP", "Santos"), ("SP", "")])
    got = cities.standard_city_names(spark.createDataFrame(rows, "state string, raw_city string"))
    assert {(r.state, r.raw_city): (r.city, r.row_count) for r in got.collect()} == {
        ("SP", "São Paulo"): ("são paulo", 3), ("SP", " SAO  PAULO "): ("são paulo", 2),
        ("SP", "São\tPaulo"): ("são paulo", 1), ("RJ", "sao paulo"): ("são paulo", 1),
        ("RJ", "são paulo"): ("são paulo", 1), (None, "Sao Paulo"): ("sao paulo", 1),
        ("SP", "Santos"): ("santos", 1), ("SP", ""): ("", 1)}
