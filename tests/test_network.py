"""Test network components, hub reachability and lowest-emission journeys on a small graph."""

import pytest

from raillake.plans.network import jobs
from tests.support import add_files, make_export, collect_sorted_tuples


def test_network_with_ties_disconnected_components_and_invalid_costs(spark, tmp_path):
    services = [
        ("A", "B", "Jour", "0.1"),
        ("B", "C", "Nuit", "0.2"),
        ("A", "C", "Nuit", "0.3"),
        ("B", "", "Jour", "-5"),
        ("C", "", "Jour", None),
        ("X", "Y", "Nuit", "1"),
        ("A", "X", None, "1"),
    ]
    columns = (
        "origin_stop_name",
        "destination_stop_name",
        "service_type",
        "total_emission_gco2e",
    )
    rows = [
        make_export(row_id, **dict(zip(columns, service)))
        for row_id, service in enumerate(services)
    ]
    data_dir = add_files(tmp_path, trip_exports=rows)

    def collect_by_station(job):
        return {
            name: metrics
            for name, _, *metrics in collect_sorted_tuples(job(spark, data_dir))
        }

    # No day train arrives at C, but one leaves it, and connected components ignore edge direction.
    assert collect_by_station(jobs.network_components) == {
        **dict.fromkeys(["A", "B", "C", ""], [1, 4, 1, 4]),
        "X": [4, 2, 4, 1],
        "Y": [4, 2, 6, 1],
    }
    assert collect_by_station(jobs.hub_reachability) == {
        "A": [0, 0, False],
        "B": [1, 1, False],
        "C": [1, None, True],
        "": [2, 2, False],
        **dict.fromkeys("XY", [None, None, False]),
    }
    assert collect_by_station(jobs.lowest_emission_journeys) == {
        "A": [0, 0],
        "B": [0.1, 1],
        "C": [0.3, 1],
    }
