"""Merging the spellings of a desk's name."""

from tradewatch.operators.desks import with_merged_desks
from tradewatch.operators.monitoring import desk_spelling_variants


def test_spellings_become_the_most_frequent_one(spark):
    desks = ["Crédit Desk", "Crédit Desk", "credit desk", "CRÉDIT DESK", "Rates", "rates", None, "Other"]
    rows = spark.createDataFrame(list(enumerate(desks)), "id int, trader_desk string")
    got = [r.trader_desk for r in with_merged_desks(rows).orderBy("id").collect()]
    assert got == ["Crédit Desk"] * 4 + ["Rates", "Rates", None, "Other"]


def test_no_trades(spark):
    assert with_merged_desks(spark.createDataFrame([], "id int, trader_desk string")).count() == 0


def test_the_report_of_spellings_knows_the_same_desks_as_the_merge(spark):
    desks = ["Crédit FX", "Crédit FX", "CreditFX", "Łódź", "łodź", "Rates", None]
    rows = spark.createDataFrame([(d,) for d in desks], "trader_desk string")
    found = {(r.trader_desk, r.n_rows, r.canonical_desk) for r in desk_spelling_variants(rows).collect()}
    assert found == {("Crédit FX", 2, "Crédit FX"), ("CreditFX", 1, "Crédit FX"), ("Łódź", 1, "Łódź"), ("łodź", 1, "Łódź")}
