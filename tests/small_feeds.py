"""Synthetic GTFS and night train feeds, small enough to verify by hand."""

import json

from raillake.sources.tables import SCHEMAS


def table(name, rows):
    """Build ``{name: records}`` by mapping each row's values to the raw table's leading columns."""
    columns = [column_ddl.split()[0] for column_ddl in SCHEMAS[name].split(",")]
    return {name: [dict(zip(columns, row)) for row in rows]}


TRIPS = [
    (1, "1:OM", "rail", "twice"),
    (2, "2:NT", "rail", "unlisted"),
    (3, "2:NT", "rail", "twice"),
    (4, "3:XY", "rail", None),
    (5, "loop", "rail", "twice"),
    (6, "idle", "rail", "twice"),
    (7, "1:OM", "bus", "twice"),
    (8, "foreign", "private", "twice"),
    (9, "lost", None, "twice"),
]
STOP_TIMES = [
    ("1:OM", 1, "a", None, "8:05:30"),
    ("1:OM", 10, "b", "09:35:00", None),
    ("1:OM", 10, "b", "09:35:00", None),
    ("2:NT", 1, "unknown", None, "21:00:00"),
    ("2:NT", 2, "a", None, "22:00:00"),
    ("2:NT", 3, "b", "23:00:00", "23:05:00"),
    ("2:NT", 4, "z", "30:20:00", None),
    ("3:XY", 1, "b", None, "soon"),
    ("3:XY", 2, "a", "11:00:00", None),
    ("loop", 1, "a", "10:00:00", "10:00:00"),
    ("stray", 1, "a", None, None),
]
CALENDAR_DATES = [
    ("twice", "20260601", 1),
    ("twice", "20260603", 1),
    ("twice", "20260631", 1),
    ("twice", "20260603", 2),
]
NIGHT_TRIP = {
    "is_active": "Y",
    "agency_id": "Sleeper",
    "service_id": "daily",
    "trip_origin": "Wien",
    "trip_headsign": "Zell",
    "origin_departure_time": "1899-12-30T21:00",
    "destination_arrival_time": "1899-12-30T07:00",
}
DOCUMENTS = [
    (
        1,
        "stops.json",
        json.dumps({"Wien": {"stop_country": "AT"}, "Zell": {"stop_country": "CH"}}),
    ),
    (2, "trips.json", json.dumps({"n": NIGHT_TRIP})),
    # Deliberately truncated to produce malformed JSON.
    (3, "trips.json", json.dumps({"m": NIGHT_TRIP})[:-9]),
]
CODES = [
    ("brand", "OM", "Omnibus"),
    ("brand", "NT", "Noctilien"),
    ("emission", "Omnibus", "2.5"),
    ("foreign_station", "Zell", "CH"),
]
ROUTES = [
    ("rail", "0410", None, "Main line", 2),
    ("bus", "0410", None, None, 3),
    ("private", "410", None, None, 2),
]
FEEDS = {
    **table("gtfs_agency", [("0410",)]),
    **table("gtfs_routes", ROUTES),
    **table(
        "gtfs_stops",
        [("a", "Aval", 0, 0), ("b", "Bourg", 1, 0), ("z", "Zell", None, None)],
    ),
    **table("gtfs_trips", TRIPS),
    **table("gtfs_stop_times", STOP_TIMES),
    **table("gtfs_calendar_dates", CALENDAR_DATES),
    **table("night_files", DOCUMENTS),
    **table("code_lists", CODES),
}
