"""Country/city parsing and the two population joins on hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from linework.operators import joins, records
from tests.conftest import lines_df

COUNTRIES = [
    "aa,Alphaland",
    "bb,Betaland, Republic of",
    "cc,Twinland, Upper",
    "cd,Twinland",
    "ee,Emptyland",
    "nn,Nullland",
]

CITIES = [
    "aa,one,One,01,100,1.5,2.5",
    "aa,two,Twó,A2,250,-1.5,3.0",
    "aa,three,Three,03,,0.0,0.0",
    "bb,four,Four,,40,4.0,4.5",
    "cc,five,Five,05,7,5.0,5.5",
    "cd,six,Six,06,11,6.0,6.5",
    "nn,seven,Seven,07,,7.0,7.5",
    "zz,eight,Eight,08,9,8.0,8.5",
    ",nine,Nine,09,5,9.0,9.5",
    "bb,ten,Ten,10,2,,",
    "aa,eleven,Eleven,11,1,1.0,1.0,extra",
]


def _as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_parse_country_keeps_two_fields(spark):
    got = records.parse_country(lines_df(spark, COUNTRIES)).select("countryCode").collect()
    assert sorted(r[0] for r in got) == ["aa", "cd", "ee", "nn"]


def test_country_rejects_report_widths(spark):
    got = records.country_rejects(lines_df(spark, COUNTRIES + ["", ",,", "xx,Name,"])).collect()
    widths = {r["line"]: r["n_fields"] for r in got}
    assert widths == {"bb,Betaland, Republic of": 3, "cc,Twinland, Upper": 3, "": 1, ",,": 0}


def test_parse_city_first_nine(spark):
    got = records.parse_city(lines_df(spark, CITIES), keep=("seq",)).orderBy("seq").collect()
    assert [r["cityName"] for r in got] == ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
    region = {r["cityName"]: r["regionCode"] for r in got}
    assert region["two"] is None and region["four"] is None and region["one"] == 1


@pytest.mark.parametrize(
    "bad, parse_fails, kept",
    [
        ("Code,City,Name,Region,Population,Lat,Lon", False, 10),
        ("aa,x,X,01,many,1.0,1.0", False, 10),
        ("aa,x,X,01,1.5,1.0,1.0", True, 9),
        ("aa,x,X,01, 12,1.0,1.0", True, 9),
        ("aa,short", False, 9),
    ],
)
def test_parse_city_bad_lines(spark, bad, parse_fails, kept):
    df = lines_df(spark, CITIES + [bad])
    if parse_fails:
        with pytest.raises(Exception, match="rejected record"):
            records.parse_city(df).collect()
    else:
        assert records.parse_city(df).count() == kept
    assert records.parse_city(df, on_error="drop").count() == kept


def test_quarantine_accounts_for_every_line(spark):
    df = lines_df(spark, CITIES + ["aa,x,X,01,1.5,1.0,1.0", "aa,short"])
    q = records.city_quarantine(df, keep=("seq",))
    ok = records.parse_city(df, keep=("seq",), on_error="drop")
    assert q.count() + ok.count() == df.count()
    assert {r["reason"] for r in q.collect()} == {"width", "integer"}


def test_population_by_name(spark):
    got = _as_dict(joins.population_by_name(lines_df(spark, COUNTRIES), lines_df(spark, CITIES)), "country", "population")
    assert got == {"Alphaland": 351, "Betaland": 42, "Twinland": 18, "zz": 9}


def test_population_by_code(spark):
    got = joins.population_by_code(lines_df(spark, COUNTRIES), lines_df(spark, CITIES)).collect()
    assert sorted((r["countryCode"], r["country"], r["population"]) for r in got) == [
        ("aa", "Alphaland", 351),
        ("bb", "Betaland", 42),
        ("cc", "Twinland", 7),
        ("cd", "Twinland", 11),
        ("ee", "Emptyland", 0),
        ("nn", "Nullland", 0),
    ]


@pytest.mark.parametrize(
    "bad, by_name_fails, by_code_fails",
    [
        ("Code,City,Name,Region,Population,Lat,Lon", True, False),
        ("aa,x,X,01,many,1.0,1.0", True, True),
        ("aa,x,X,01,1.5,1.0,1.0", True, True),
        ("aa,short", True, True),
        ("zz,short", True, False),
    ],
)
def test_join_policies_on_bad_lines(spark, bad, by_name_fails, by_code_fails):
    countries, cities = lines_df(spark, COUNTRIES), lines_df(spark, CITIES + [bad])
    for fails, job in ((by_name_fails, joins.population_by_name), (by_code_fails, joins.population_by_code)):
        if fails:
            with pytest.raises(Exception, match="rejected record"):
                job(countries, cities).collect()
        else:
            job(countries, cities).collect()
    # under drop both give the clean answers
    assert _as_dict(joins.population_by_name(countries, cities, "drop"), "country", "population")["Alphaland"] == 351
    assert len(joins.population_by_code(countries, cities, "drop").collect()) == 6


def test_repeated_code_renames_or_fails(spark):
    countries, cities = lines_df(spark, COUNTRIES + ["aa,Newland"]), lines_df(spark, CITIES)
    got = _as_dict(joins.population_by_name(countries, cities), "country", "population")
    assert got["Newland"] == 351 and "Alphaland" not in got
    with pytest.raises(Exception, match="repeated country code"):
        joins.population_by_code(countries, cities).collect()
    dropped = joins.population_by_code(countries, cities, "drop").where(F.col("countryCode") == "aa").first()
    assert dropped["country"] == "Newland"


def test_counters_in_same_pass(spark):
    obs = Observation("t")
    joins.population_by_name(
        lines_df(spark, COUNTRIES), lines_df(spark, CITIES + ["aa,short"]), "drop", observation=obs
    ).collect()
    assert obs.get == {"rejected": 1, "skipped": 3, "counted": 8}


def test_by_name_plan_broadcasts_lookup(spark):
    df = joins.population_by_name(lines_df(spark, COUNTRIES), lines_df(spark, CITIES))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_equal_when_codes_and_names_unique(spark):
    countries = lines_df(spark, ["aa,A", "bb,B"])
    cities = lines_df(spark, ["aa,x,X,1,5,1,1", "bb,y,Y,1,7,1,1", "aa,z,Z,1,1,1,1"])
    a = _as_dict(joins.population_by_name(countries, cities), "country", "population")
    b = _as_dict(joins.population_by_code(countries, cities), "country", "population")
    assert a == b == {"A": 6, "B": 7}


def test_tagged_union_and_csv_load(spark):
    u = records.tagged_union(
        {1: records.country_pairs(lines_df(spark, ["aa,A", "solo"])), 2: records.city_pairs(lines_df(spark, ["aa,x"]))}
    ).collect()
    assert sorted(tuple(r) for r in u) == [("aa", 1, "A"), ("aa", 2, "aa,x")]
    got = records.csv_load(lines_df(spark, ['a,"x,y",,', ""])).collect()
    assert [r["fields"] for r in got] == [["a", '"x', 'y"', None, None], [None]]


def test_landed_lines_drop_crlf_half(spark):
    df = records.landed_lines(lines_df(spark, ["a,b\r", "c\rd", ""]))
    assert [r["line"] for r in df.orderBy("seq").collect()] == ["a,b", "c", "d", ""]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    countries = lines_df(spark, COUNTRIES).repartition(parts)
    cities = lines_df(spark, CITIES * 5).repartition(parts)
    by_name = _as_dict(joins.population_by_name(countries, cities), "country", "population")
    assert by_name == {"Alphaland": 1755, "Betaland": 210, "Twinland": 90, "zz": 45}
    by_code = {r["countryCode"]: r["population"] for r in joins.population_by_code(countries, cities).collect()}
    assert by_code == {"aa": 1755, "bb": 210, "cc": 35, "cd": 55, "ee": 0, "nn": 0}
