"""Entry points that query the warehouse.

``location`` holds a published warehouse, or raw exports from which one is derived on the fly. Jobs
that replay the access log read it from ``data_dir`` and load the warehouse from ``warehouse``,
falling back to the exports in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raillake.plans.quality.jobs import latest_quality_runs
from raillake.plans.serving import indicators, replay
from raillake.plans.serving.search import (
    DEFAULT_LIMIT,
    SORT_COLUMNS,
    Search,
    paginate,
    get_search_page,
)
from raillake.plans.warehouse.model import STATION_PAIR_KEY
from raillake.plans.warehouse.reading import open_warehouse, cast_decimals_to_double
from raillake.runtime import materialize, run_concurrently
from raillake.sources.store import Store
from raillake.sources.tables import read_table


def service_search(
    spark: SparkSession,
    location: str,
    ville_depart: str | None = None,
    ville_arrivee: str | None = None,
    type_train: str | None = None,
    service_type: str | None = None,
    pays_origine: str | None = None,
    pays_destination: str | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return one page of services matching the given filters, with the total match count."""
    search = Search(
        ville_depart,
        ville_arrivee,
        type_train,
        service_type,
        pays_origine,
        pays_destination,
        limit,
        offset,
    )
    return cast_decimals_to_double(
        get_search_page(open_warehouse(spark, location), search)
    )


def service_detail(spark: SparkSession, location: str, trip_id: str) -> DataFrame:
    """Return the service with this trip id, or an empty DataFrame if there is none."""
    return cast_decimals_to_double(
        open_warehouse(spark, location).services(among=[trip_id])
    )


def service_pages(spark: SparkSession, location: str, page_size: int = 20) -> DataFrame:
    """Paginate all services deterministically, ordered by departure time."""
    services = open_warehouse(spark, location).services(
        "trip_id",
        "heure_depart",
        "heure_arrivee",
        "gare_origine",
        "gare_destination",
        "type_train",
        "service_type",
    )
    return paginate(services, page_size)


def search_totals_batch(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the matches for every logged search, including zero-result searches."""
    services = open_warehouse(spark, warehouse or data_dir).services(
        *replay.SEARCHED_COLUMNS
    )
    return replay.search_totals(read_table(spark, data_dir, "api_requests"), services)


def unanswered_searches(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank zero-result searches, which indicate gaps in the data or in the network."""
    services = open_warehouse(spark, warehouse or data_dir).services(
        *replay.SEARCHED_COLUMNS
    )
    return replay.unanswered_searches(
        read_table(spark, data_dir, "api_requests"), services
    )


def search_pages_batch(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replay every logged search and return the requested page of results."""
    services = open_warehouse(spark, warehouse or data_dir).services(
        *SORT_COLUMNS, *replay.SEARCHED_COLUMNS
    )
    return replay.search_pages(read_table(spark, data_dir, "api_requests"), services)


def service_lookup_batch(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replay every logged service lookup, flagging ids that are not found."""
    services = open_warehouse(spark, warehouse or data_dir).services()
    return cast_decimals_to_double(
        replay.service_lookups(read_table(spark, data_dir, "api_requests"), services)
    )


def pick_lists(spark: SparkSession, location: str) -> DataFrame:
    """List the search form's options: countries, operators, stations, station names and train types."""
    warehouse = open_warehouse(spark, location, many_reads=True)
    loaders = [
        lambda name=name: warehouse.table(name) for name in ("pays", "gare", "ligne")
    ]
    countries, stations, routes = run_concurrently(spark, loaders)
    return indicators.build_pick_lists(
        countries, warehouse.table("operateur"), stations, routes
    )


def services_by_operator(spark: SparkSession, location: str) -> DataFrame:
    """Rank all operators by service count."""
    services = open_warehouse(spark, location).services("nom_operateur")
    return indicators.rank_operators(indicators.tally(services))


def services_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Rank all origin countries by service count."""
    services = open_warehouse(spark, location).services(
        "pays_origine", "nom_pays_origine"
    )
    return indicators.rank_countries(indicators.tally(services))


def _load_service_counts(spark: SparkSession, location: str) -> DataFrame:
    return materialize(
        indicators.tally(
            open_warehouse(spark, location).services(*indicators.SERVICE_COUNT_KEYS)
        )
    )


def control_dashboard(
    spark: SparkSession, location: str, output: str | None = None, top: int = 15
) -> DataFrame:
    """Write the control dashboard's panels to ``output`` and return its one-row summary.

    The panels are ``run_history``, ``operators``, ``countries``, ``top_operators`` and
    ``top_countries``. Services are scanned only once.
    """
    with Store(spark, output).commit() as commit:
        runs, service_counts = run_concurrently(
            spark,
            [
                lambda: commit.replace(
                    "run_history", latest_quality_runs(spark, location)
                ),
                lambda: _load_service_counts(spark, location),
            ],
        )
        operators, countries = run_concurrently(
            spark,
            [
                lambda: commit.replace(
                    "operators", indicators.rank_operators(service_counts)
                ),
                lambda: commit.replace(
                    "countries", indicators.rank_countries(service_counts)
                ),
            ],
        )
        tables = commit.replace_all(
            {
                "top_operators": operators.filter(F.col("position") <= top),
                "top_countries": countries.filter(F.col("position") <= top),
                "summary": indicators.dashboard_summary(
                    service_counts, operators, countries, runs
                ),
            }
        )
    return tables["summary"]


def portal_indicators(spark: SparkSession, location: str, top: int = 8) -> DataFrame:
    """Return the portal's totals, day and night shares, and top operators and countries."""
    return indicators.build_portal_page(_load_service_counts(spark, location), top)


def country_pair_flows(spark: SparkSession, location: str) -> DataFrame:
    """Compare day and night service metrics by origin and destination country."""
    services = open_warehouse(spark, location).services(
        "pays_origine",
        "pays_destination",
        "service_type",
        "nom_operateur",
        "distance_km",
        "frequence_semaine",
    )
    return indicators.compute_country_pair_flows(services)


def emission_summary(spark: SparkSession, location: str) -> DataFrame:
    """Sum weekly distance and emissions by service type and train type, with subtotals."""
    services = open_warehouse(spark, location).services(
        "service_type",
        "type_train",
        "distance_km",
        "emission_totale_gco2e",
        "frequence_semaine",
    )
    return indicators.summarise_emissions(services)


def coverage_counts_approx(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct stations and direct links per operator and per country."""
    return indicators.estimate_coverage(
        open_warehouse(spark, location).services("nom_operateur", *STATION_PAIR_KEY)
    )
