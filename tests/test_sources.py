"""Test reading GTFS feeds and exports in their published formats."""

import zipfile

import pytest

from raillake.plans.feeds.jobs import (
    gtfs_calendar_frequency,
    gtfs_trip_endpoints,
    ingest_gtfs_bundle,
)
from raillake.runtime import settings
from raillake.sources.code_lists import read_code_lists
from raillake.sources.delimited import LayoutError, read_written_csv, write_csv
from raillake.sources.exports import read_csv_exports, read_exports
from raillake.sources.gtfs import read_gtfs
from raillake.sources.tables import WEEKDAYS
from tests.support import collect_sorted_tuples

GTFS_BUNDLE = {
    "agency.txt": "\N{BYTE ORDER MARK}agency_id,agency_name\r\n0410,Rail\r\n410,\r\n",
    "routes.txt": 'route_type,route_id,agency_id,route_long_name,route_color\n2,R,0410," A, ""B"" ",red\n',
    "trips.txt": "route_id,service_id,trip_id\nR,007,late\nR,007,early\n",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\na,Écluse,48,2\nb,Bourg,north,2\n",
    "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
    "late,25:10:00,25:10:00,b,10\nlate,23:00:00,23:05:00,a,9\n",
    "calendar_dates.txt": "service_id,date,exception_type\n007,20260601,1\n",
}


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [" a ", "\t", 'say "b"', '"', "c,d", "e\nf", "g\r\nh", "i\rj", "\\", '\\"']
    values += ["#k", "NaN", "null", "007", "Ж😀"]
    rows = [(value, index) for index, value in enumerate([*values, "", None])]
    input_df = spark.createDataFrame(rows, "trip_id string, row_id bigint")
    folder = str(tmp_path / "csv")
    write_csv(input_df, folder)

    def collect_trip_ids(df):
        return [value for _, value in collect_sorted_tuples(df, "row_id", "trip_id")]

    assert collect_trip_ids(read_written_csv(spark, [folder], input_df.schema)) == [
        *values,
        "",
        None,
    ]
    assert collect_trip_ids(read_csv_exports(spark, [folder])) == [*values, None, None]


def test_exports_are_unioned_by_name_and_numbered_in_file_order(spark, tmp_path):
    files = {
        "first [100%].csv": "trip_id,traction\n"
        + "".join(f"t{99 - line},diesel\n" for line in range(40)),
        "later/second.csv": '\nunknown, distance_km ,trip_id\r\nx,01.50,"two\nlines"\r\n',
        "later/only_header.csv": "trip_id\n",
        "later/empty.csv": "",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        exports_df = read_csv_exports(spark, [write_files(tmp_path, files)])
        assert collect_sorted_tuples(
            exports_df, "row_id", "file_name", "trip_id", "distance_km", "traction"
        ) == [
            *(
                (line + 1, "first [100%].csv", f"t{99 - line}", None, "diesel")
                for line in range(40)
            ),
            (41, "second.csv", "two\nlines", "01.50", None),
        ]


def test_file_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    trips_csv = "route_id,service_id,trip_id\n" + "".join(
        f"R,007,t{999 - line}\n" for line in range(200)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        feed = read_gtfs(
            spark, write_files(tmp_path, GTFS_BUNDLE | {"trips.txt": trips_csv})
        )
        assert (
            feed.stop_times.rdd.getNumPartitions() > 1 and feed.stop_times.count() == 2
        )
        assert collect_sorted_tuples(feed.trips, "line_no", "trip_id") == [
            (line + 1, f"t{999 - line}") for line in range(200)
        ]


@pytest.mark.parametrize("other", ["one line", "two\nlines", 'a "quote",\r\nthen more'])
def test_exports_are_split_across_partitions_unless_multiline(spark, tmp_path, other):
    escaped_value = other.replace('"', '""')
    plain_csv = "".join(f'"t, ""{line}""",{line}\r\n' for line in range(200))
    files = {
        "plain.csv": f'\N{BYTE ORDER MARK}"trip_id",row_id\r\n{plain_csv}',
        "other [100%].csv": "row_id,gauge,trip_id\n"
        + "".join(f'{line},56","{escaped_value}"\n' for line in range(200, 300)),
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        exports_df = read_exports(spark, write_files(tmp_path, files))
        partition_ids = {
            partition_id
            for row_id, partition_id in exports_df.selectExpr(
                "row_id", "spark_partition_id()"
            ).collect()
            if row_id < 200
        }
        assert len(partition_ids) > 4
        assert collect_sorted_tuples(exports_df, "row_id", "trip_id") == [
            (n, f't, "{n}"' if n < 200 else other) for n in range(300)
        ]


def test_weekly_calendar_is_read_from_bundle(spark, tmp_path):
    calendar_csv = f"service_id,{','.join(WEEKDAYS)},start_date,end_date\n007,0,0,0,0,0,1,1,20260601,20260607\n"
    frequency_df = gtfs_calendar_frequency(
        spark, write_files(tmp_path, GTFS_BUNDLE | {"calendar.txt": calendar_csv})
    )
    assert collect_sorted_tuples(
        frequency_df, "service_id", "scheduled_days", "added_days", "frequency_per_week"
    ) == [("007", 2, 1, 3)]


def test_zipped_bundle_is_ingested_with_declared_types(spark, tmp_path):
    archive_path = str(tmp_path / "the feed.zip")
    landing_dir = str(tmp_path / "landed")
    with zipfile.ZipFile(archive_path, "w", zipfile.ZIP_DEFLATED) as bundle:
        for name, content in GTFS_BUNDLE.items():
            bundle.writestr(f"export/{name}", content)

    column_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            ingest_gtfs_bundle(spark, archive_path, landing_dir)
        )
    }
    assert len(column_stats) == 27
    assert column_stats["gtfs_agency", "agency_id"] == (2, 2, 2, 7)
    assert column_stats["gtfs_agency", "agency_url"] == (2, 0, 0, 0)
    assert column_stats["gtfs_stops", "stop_lat"] == (2, 1, 1, None)
    assert column_stats["gtfs_calendar_dates", "service_date"] == (1, 1, 1, 8)

    feed = read_gtfs(spark, landing_dir)
    assert collect_sorted_tuples(feed.trips, "line_no", "trip_id", "service_id") == [
        (1, "late", "007"),
        (2, "early", "007"),
    ]
    assert collect_sorted_tuples(feed.routes, "route_long_name") == [(' A, "B" ',)]
    assert collect_sorted_tuples(gtfs_trip_endpoints(spark, landing_dir)) == [
        ("late", "Écluse", 48, 2, "23:05:00", "Bourg", 48, 2, "25:10:00")
    ]


def test_incomplete_bundle_error_lists_missing_files_and_columns(spark, tmp_path):
    without_stops = {
        name: content for name, content in GTFS_BUNDLE.items() if name != "stops.txt"
    }
    with pytest.raises(LayoutError, match="lacks stops.txt"):
        read_gtfs(spark, write_files(tmp_path, without_stops))
    with pytest.raises(LayoutError, match="stops.txt lacks .* stop_lat, stop_lon"):
        read_gtfs(spark, write_files(tmp_path, {"stops.txt": "stop_id,stop_name\n"}))


def test_code_lists_load_from_csv_and_reject_duplicates(spark, tmp_path):
    code_lists_csv = "list_name,code,mapped\ncountry,NA,Navarre\nbrand,NA,Navette\n"
    assert (
        read_code_lists(
            spark, write_files(tmp_path, {"code_lists.csv": code_lists_csv})
        )
        .filter("code = 'NA'")
        .count()
        == 2
    )
    with pytest.raises(ValueError, match="more than once in list brand"):
        read_code_lists(
            spark,
            write_files(
                tmp_path, {"code_lists.csv": code_lists_csv + "brand,NA,Night\n"}
            ),
        )
