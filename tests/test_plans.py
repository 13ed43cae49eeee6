"""Every table-driven job against its reference SQL, on the smallest and the odd tables."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import Observation

from linework.plans import cities, landing, listing, records, texts, tracks
from tests.oracle import assert_same, duck

JOBS = [
    (cities.country_population_by_name, cities.POPULATION_BY_NAME_SQL),
    (cities.country_population_by_code, cities.POPULATION_BY_CODE_SQL),
    (cities.join_rule_differences, cities.JOIN_RULE_DIFFERENCES_SQL),
    (cities.country_total_upper_names, cities.COUNTRY_TOTAL_UPPER_NAMES_SQL),
    (cities.lookup_last_wins, cities.LOOKUP_LAST_WINS_SQL),
    (cities.duplicate_country_codes, cities.DUPLICATE_COUNTRY_CODES_SQL),
    (cities.required_fields_filter, cities.REQUIRED_FIELDS_FILTER_SQL),
    (cities.broadcast_lookup_join, cities.BROADCAST_LOOKUP_JOIN_SQL),
    (cities.tagged_union, cities.TAGGED_UNION_SQL),
    (cities.parse_country, cities.PARSE_COUNTRY_SQL),
    (cities.country_reject_report, cities.COUNTRY_REJECT_REPORT_SQL),
    (cities.parse_city, cities.PARSE_CITY_SQL),
    (cities.city_parse_quarantine, cities.CITY_PARSE_QUARANTINE_SQL),
    (cities.city_rule_acceptance, cities.CITY_RULE_ACCEPTANCE_SQL),
    (cities.csv_load, cities.CSV_LOAD_SQL),
    (cities.split_keep_empty, cities.SPLIT_KEEP_EMPTY_SQL),
    (cities.split_drop_trailing, cities.SPLIT_DROP_TRAILING_SQL),
    (cities.is_numeric, cities.IS_NUMERIC_SQL),
    (cities.parse_number, cities.PARSE_NUMBER_SQL),
    (cities.sql_to_upper, cities.SQL_TO_UPPER_SQL),
    (records.grouped_sum, records.GROUPED_SUM_SQL),
    (records.country_city_profile, records.COUNTRY_CITY_PROFILE_SQL),
    (records.required_fields_records, records.REQUIRED_FIELDS_RECORDS_SQL),
    (records.bag_count, records.BAG_COUNT_SQL),
    (records.long_max, records.LONG_MAX_SQL),
    (records.bigint_max, records.BIGINT_MAX_SQL),
    (records.encoded_size_profile, records.ENCODED_SIZE_PROFILE_SQL),
    (records.upper_first_field, records.UPPER_FIRST_FIELD_SQL),
    (records.udf_scalar, records.UDF_SCALAR_SQL),
    (records.udaf_algebraic, records.UDAF_ALGEBRAIC_SQL),
    (records.udaf_accumulator, records.UDAF_ACCUMULATOR_SQL),
    (records.udaf_sql, records.UDAF_SQL_SQL),
    (records.kv_text_sink, records.KV_TEXT_SINK_SQL),
    (records.avro_scan, records.AVRO_SCAN_SQL),
    (records.avro_population_total, records.AVRO_POPULATION_TOTAL_SQL),
    (records.country_csv_to_avro, cities.PARSE_COUNTRY_SQL),
    (records.city_csv_to_avro, records.CITY_CSV_TO_AVRO_SQL),
    (records.city_csv_avro_total, records.CITY_CSV_AVRO_TOTAL_SQL),
    (tracks.tsv_width_filter, tracks.TSV_WIDTH_FILTER_SQL),
    (tracks.tsv_field_extract, tracks.TSV_FIELD_EXTRACT_SQL),
    (tracks.tsv_bad_id_quarantine, tracks.TSV_BAD_ID_QUARANTINE_SQL),
    (tracks.artist_track_counts, tracks.ARTIST_TRACK_COUNTS_SQL),
    (listing.listing_file_selection, listing.LISTING_FILE_SELECTION_SQL),
    (listing.directory_size_summary, listing.DIRECTORY_SIZE_SUMMARY_SQL),
    (listing.compaction_candidates, listing.COMPACTION_CANDIDATES_SQL),
    (listing.directory_growth_by_day, listing.DIRECTORY_GROWTH_BY_DAY_SQL),
    (texts.token_count, texts.TOKEN_COUNT_SQL),
    (texts.chained_transforms, texts.CHAINED_TRANSFORMS_SQL),
    (records.nearest_large_city, records.NEAREST_LARGE_CITY_SQL),
    (texts.word_file_index, texts.WORD_FILE_INDEX_SQL),
    (records.city_map_tiles, records.CITY_MAP_TILES_SQL),
    (listing.avro_conversion_backlog, listing.AVRO_CONVERSION_BACKLOG_SQL),
    (landing.late_file_effect, landing.LATE_FILE_EFFECT_SQL),
    (landing.late_landing_files, landing.LATE_LANDING_FILES_SQL),
    (landing.city_line_copies, landing.CITY_LINE_COPIES_SQL),
    (landing.country_code_case_conflicts, landing.COUNTRY_CODE_CASE_CONFLICTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    # The tables hold lines that the default policy stops at.
    options = {"on_error": "drop"} if "on_error" in inspect.signature(job).parameters else {}
    assert_same(job(spark, folder, **options), con, sql)


@pytest.mark.parametrize(
    "job",
    [cities.country_population_by_name, cities.country_population_by_code, records.city_csv_to_avro, records.city_csv_avro_total],
    ids=lambda j: j.__name__,
)
def test_a_rejected_line_stops_the_job_or_is_counted(spark, workdir, job):
    lines = ["aa,x,X,1,5,1,1", "aa,x,X,1,1.5,1,1"]
    spark.createDataFrame([(1, "aa,Aland")], "seq bigint, line string").write.parquet(f"{workdir}/country_lines.parquet")
    cities_ = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "seq bigint, line string")
    cities_.write.parquet(f"{workdir}/city_lines.parquet")
    with pytest.raises(Exception, match="rejected record"):
        job(spark, workdir).collect()
    seen = Observation()
    kept = job(spark, workdir, on_error="drop", observation=seen).collect()
    assert [r["population"] for r in kept] == [5]
    assert seen.get["rejected"] == 1


def test_secondary_sort_layout(spark, tables):
    folder, _ = tables
    rows = records.secondary_sort(spark, folder).collect()
    by_code: dict = {}
    for r in rows:
        by_code.setdefault(r["countryCode"], []).append((r["pos"], r["population"]))
    for items in by_code.values():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        pops = [v for _, v in items]
        present = [v for v in pops if v is not None]
        assert present == sorted(present, reverse=True)
        assert pops[len(present):] == [None] * (len(pops) - len(present))
    assert len(rows) == spark.read.parquet(os.path.join(folder, "city_records.parquet")).count()


def test_key_sorted_output_parts(spark, tables):
    folder, con = tables
    rows = records.key_sorted_output(spark, folder).collect()
    expected = dict(con.sql(records.AVRO_POPULATION_TOTAL_SQL).fetchall())
    assert {r["countryCode"]: r["population"] for r in rows} == expected
    parts: dict = {}
    for r in rows:
        parts.setdefault(r["part"], []).append((r["pos"], r["countryCode"].encode()))
    assert set(parts) <= {0, 1, 2}
    for items in parts.values():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        assert [k for _, k in items] == sorted(k for _, k in items)


def test_late_files_on_built_rows(spark, tmp_path):
    import datetime as dt

    day = dt.datetime(2026, 3, 1)
    rows = [
        ("landing/cities/2026-03-01/a.csv", 1, "aa,x,X,1,1,1,1", day),
        ("landing/cities/2026-03-02/b.csv", 1, "aa,x,X,1,1,1,1", day + dt.timedelta(days=1)),
        # name date 03-01 but landed after the 03-02 file: late by 2 days
        ("landing/cities/2026-03-01/c.csv", 1, "aa,x,X,1,1,1,1", day + dt.timedelta(days=3)),
        ("landing/cities/no-date/d.csv", 1, "aa,x,X,1,1,1,1", day + dt.timedelta(days=9)),
        ("landing/cities/2026-03-01/c.csv", 1, "aa,x,X,1,1,1,1", day + dt.timedelta(days=3)),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "file string, seq bigint, line string, landed_at timestamp_ntz").write.parquet(
        f"{folder}/city_lines.parquet"
    )
    late = landing.late_landing_files(spark, folder).collect()
    assert [(r["file"], r["delay_seconds"]) for r in late] == [("landing/cities/2026-03-01/c.csv", 2 * 86400)]
    copies = landing.city_line_copies(spark, folder).collect()
    assert [(r["file"], r["n_rows"], r["n_lines"], r["n_copies"]) for r in copies] == [
        ("landing/cities/2026-03-01/c.csv", 2, 1, 1)
    ]


def test_copy_batches_are_equally_heavy(spark, tables):
    folder, con = tables
    files = con.sql("SELECT path, arg_max(size_bytes, (modified_at, size_bytes)) FROM object_listing WHERE NOT is_dir GROUP BY 1").fetchall()
    for n in (1, 7, 100, len(files) + 5):
        rows = listing.storage_copy_plan(spark, folder, n).collect()
        assert sorted((r["path"], r["size_bytes"]) for r in rows) == sorted(files)
        counts, sizes = [0] * n, [0] * n
        for r in rows:
            counts[r["batch"]] += 1
            sizes[r["batch"]] += r["size_bytes"]
        assert max(counts) - min(counts) <= 1
        assert max(sizes) - min(sizes) <= max(size for _, size in files)


def test_a_late_file_changes_totals_until_its_date_is_reached(spark, tmp_path):
    import datetime as dt

    rows = [
        ("c/2026-03-01/a.csv", "aa,x,X,1,5,1,1", 1),
        ("c/2026-03-03/b.csv", "aa,x,X,1,10,1,1\rbb,y,Y,1,2,1,1\r", 3),
        ("c/2026-03-02/late.csv", "aa,x,X,1,100,1,1", 4),
        ("c/2026-03-02/late.csv", "aa,x,X,1,100,1,1", 4),
        ("c/2026-02-30/no-date.csv", "aa,x,X,1,1000,1,1", 2),
    ]
    rows = [(file, i, line, dt.datetime(2026, 3, day)) for i, (file, line, day) in enumerate(rows)]
    folder = str(tmp_path)
    schema = "file string, seq bigint, line string, landed_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/city_lines.parquet")
    got = [tuple(r) for r in landing.late_file_effect(spark, folder).collect()]
    assert got == [("c/2026-03-02/late.csv", "aa", 215, 205, 10)]
    huge = [(f"c/2026-03-0{d}/{d}.csv", d, f"aa,x,X,1,{1 << 62},1,1", dt.datetime(2026, 3, 10 - d)) for d in (1, 2, 3)]
    spark.createDataFrame(huge, schema).write.mode("overwrite").parquet(f"{folder}/city_lines.parquet")
    with pytest.raises(Exception, match="(?i)overflow|out of range|CAST"):
        landing.late_file_effect(spark, folder).collect()
