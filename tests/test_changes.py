"""Test change detection between two warehouses, using candidate filtering to avoid redundant work."""

from raillake.plans.warehouse.changes import find_change_candidates, diff_services
from raillake.plans.warehouse.model import TABLES
from raillake.plans.warehouse.reading import PublishedWarehouse, open_stored_warehouse
from raillake.sources.store import Store
from tests.support import add_files, make_export, collect_sorted_tuples


def test_diff_of_change_candidates_matches_full_diff(spark, tmp_path):
    exports = [
        make_export(1, distance_km=None),
        make_export(2, destination_stop_name="Terminus"),
        make_export(
            3,
            origin_stop_name="Depot",
            destination_stop_name="Terminus",
            route_name="Branch",
        ),
        make_export(4, destination_country="CH"),
    ]
    old_warehouse = open_stored_warehouse(
        spark, add_files(tmp_path, trip_exports=exports, code_lists=[])
    )
    tables = {
        name: old_warehouse.table(name).replace(
            {"Terminus": "End", "Depot": "Yard", "Branch": "Spur"}
        )
        for name in TABLES
    }
    tables["pays"] = tables["pays"].replace("CH", None, "nom_pays")
    duplicate_df = tables["desserte"].filter("trip_id = 'T2'")
    tables["desserte"] = (
        tables["desserte"].union(duplicate_df).union(duplicate_df.replace("T2", None))
    )
    with Store(spark).commit() as commit:
        commit.replace_all(tables)
    new_warehouse = PublishedWarehouse(commit)

    changes = collect_sorted_tuples(
        diff_services(*find_change_candidates(old_warehouse, new_warehouse))
    )
    assert set(changes) == set(
        collect_sorted_tuples(
            diff_services(old_warehouse.services(), new_warehouse.services())
        )
    )
    assert [row[:3] for row in changes] == [
        (None, "added", None),
        *[("T2", "changed", "gare_destination")] * 4,
        ("T3", "changed", "nom_ligne,gare_origine,gare_destination"),
        ("T4", "changed", "nom_pays_destination"),
    ]
