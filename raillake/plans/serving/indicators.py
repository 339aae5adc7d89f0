"""Rankings, pick lists and metrics for the dashboard and the portal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.functions.numbers import floor_div
from raillake.operators.joins import reset_partitioning, union_all
from raillake.operators.profile import distinct_sketch
from raillake.operators.ranking import with_row_number, get_top_rows
from raillake.plans.quality.cleaning import DAY, NIGHT
from raillake.plans.quality.history import COUNTS
from raillake.plans.warehouse.model import ENDPOINTS, STATION_PAIR_KEY
from raillake.runtime import materialize

SERVICE_COUNT_KEYS = (
    "nom_operateur",
    "pays_origine",
    "nom_pays_origine",
    "service_type",
)


def is_day() -> Column:
    """Return whether a service is a day service."""
    return F.col("service_type") == DAY


def is_night() -> Column:
    """Return whether a service is a night service."""
    return F.col("service_type") == NIGHT


def tally(services: DataFrame) -> DataFrame:
    """Count services grouped by all input columns. The ranking functions take these counts as input."""
    return (
        reset_partitioning(services)
        .groupBy(services.columns)
        .agg(F.count("*").alias("nb_dessertes"))
    )


def _count_services(condition: Column | None = None) -> Column:
    service_count = (
        F.col("nb_dessertes")
        if condition is None
        else F.when(condition, F.col("nb_dessertes"))
    )
    return F.zeroifnull(F.sum(service_count))


def _rank_by_count(counts: DataFrame, tiebreaker: str, top_n: int | None) -> DataFrame:
    order_by = [F.desc("nb_dessertes"), tiebreaker]
    return (
        with_row_number(counts, order_by)
        if top_n is None
        else get_top_rows(counts, order_by, top_n)
    )


def rank_operators(counts: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank operators by service count, optionally keeping only the first ``top_n``."""
    return _rank_by_count(
        counts.groupBy("nom_operateur").agg(_count_services().alias("nb_dessertes")),
        "nom_operateur",
        top_n,
    )


def rank_countries(counts: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank origin countries by service count, optionally keeping only the first ``top_n``."""
    country_key = F.col("pays_origine").alias("code_pays"), F.col(
        "nom_pays_origine"
    ).alias("nom_pays")
    return _rank_by_count(
        counts.groupBy(*country_key).agg(_count_services().alias("nb_dessertes")),
        "code_pays",
        top_n,
    )


def dashboard_summary(
    counts: DataFrame, operators: DataFrame, countries: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build a one-row summary of the latest run's quality, day/night split, top operator and coverage.

    The four small inputs are unioned and aggregated together, which also works when some are empty.
    """
    quality_columns = ("id_log", *COUNTS, "taux_completude_pct", "taux_champs_pct")
    combined = union_all(
        [
            runs.filter("position = 1").select(*quality_columns),
            counts.select("service_type", "nb_dessertes"),
            operators.selectExpr(
                "nom_operateur",
                "nb_dessertes as of_operator",
                "position as operator_rank",
            ),
            countries.selectExpr("nb_dessertes as of_country"),
        ]
    )
    return combined.agg(
        *(F.max(name).alias(name) for name in quality_columns),
        _count_services().alias("nb_dessertes"),
        _count_services(is_day()).alias("nb_jour"),
        _count_services(is_night()).alias("nb_nuit"),
        F.try_divide(100 * _count_services(is_night()), _count_services()).alias(
            "pct_nuit"
        ),
        F.count("operator_rank").alias("nb_operateurs"),
        F.min_by("nom_operateur", "operator_rank").alias("top_operateur"),
        F.max("of_operator").alias("top_operateur_dessertes"),
        F.count("of_country").alias("nb_pays"),
        (_count_services() - F.zeroifnull(F.max("of_country"))).alias(
            "dessertes_autres_pays"
        ),
    )


def build_portal_page(counts: DataFrame, top_n: int = 8) -> DataFrame:
    """Build the portal's headline metrics and bar chart data for the top operators and countries.

    Headline shares are whole percentages of all services; bars are scaled to the largest count in their chart.
    """

    def build_headline(
        position: int, label: str, value: Column, with_share: bool = False
    ) -> Column:
        rounded_pct = floor_div(
            200 * value + _count_services(), F.greatest(2 * _count_services(), F.lit(1))
        )
        return F.struct(
            F.lit("headline").alias("section"),
            F.lit(position).cast("bigint").alias("position"),
            F.lit(label).alias("label"),
            value.alias("amount"),
            (rounded_pct if with_share else F.lit(None)).cast("double").alias("pct"),
        )

    def build_bar_chart(
        section: str, ranking: DataFrame, label_column: str
    ) -> DataFrame:
        max_count = ranking.agg(F.max("nb_dessertes")).scalar()
        return ranking.select(
            F.lit(section).alias("section"),
            "position",
            F.col(label_column).alias("label"),
            F.col("nb_dessertes").alias("amount"),
            (100 * F.col("nb_dessertes") / max_count).alias("pct"),
        )

    headlines = F.array(
        build_headline(1, "total", _count_services()),
        build_headline(2, DAY, _count_services(is_day()), with_share=True),
        build_headline(3, NIGHT, _count_services(is_night()), with_share=True),
        build_headline(4, "pays", F.count_distinct("pays_origine")),
    )
    return union_all(
        [
            counts.agg(headlines.alias("rows")).select(F.inline("rows")),
            build_bar_chart(
                "operateurs", rank_operators(counts, top_n), "nom_operateur"
            ),
            build_bar_chart("pays", rank_countries(counts, top_n), "nom_pays"),
        ]
    )


def build_pick_lists(
    countries: DataFrame, operators: DataFrame, stations: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build the search form's options, sorted and numbered within each list."""

    def select_entries(
        list_name: str, table: DataFrame, name_column: str, code_expr: str = "null"
    ) -> DataFrame:
        return table.selectExpr(
            f"'{list_name}' as list_name",
            f"{name_column} as entry_name",
            f"string({code_expr}) as entry_code",
        )

    entries = union_all(
        [
            select_entries("pays", countries, "nom_pays", "code_pays"),
            select_entries("operateurs", operators, "nom_operateur", "id_operateur"),
            select_entries("gares", stations, "nom_gare", "code_pays"),
            select_entries("noms_gares", stations, "nom_gare").distinct(),
            select_entries("types_train", routes, "type_train").distinct(),
        ]
    )
    numbered = with_row_number(
        entries, ["entry_name", "entry_code"], within=["list_name"]
    )
    return numbered.select("list_name", "position", "entry_name", "entry_code")


def compute_country_pair_flows(services: DataFrame) -> DataFrame:
    """Aggregate day and night service metrics by origin and destination country."""
    frequency = F.col("frequence_semaine")
    flows = materialize(
        services.groupBy("pays_origine", "pays_destination").agg(
            F.count_if(is_day()).alias("nb_jour"),
            F.count_if(is_night()).alias("nb_nuit"),
            F.zeroifnull(F.sum(F.when(is_day(), frequency))).alias("weekly_jour"),
            F.zeroifnull(F.sum(F.when(is_night(), frequency))).alias("weekly_nuit"),
            F.count_distinct("nom_operateur").alias("nb_operateurs"),
            F.try_divide(
                F.sum("distance_km").cast("double"), F.count("distance_km")
            ).alias("mean_distance_km"),
        )
    )
    pair_total = F.col("nb_jour") + F.col("nb_nuit")
    return flows.withColumn(
        "share_pct", 100 * pair_total / flows.agg(F.sum(pair_total)).scalar()
    )


def summarise_emissions(services: DataFrame) -> DataFrame:
    """Sum weekly kilometres and emissions per service type and train type, with subtotals.

    Services with a null distance, emission or frequency are excluded. Sums use exact decimal arithmetic.
    """
    frequency = F.col("frequence_semaine")
    metric_columns = ("nb_dessertes", "weekly_km", "weekly_gco2e")
    totals_by_type = (
        services.dropna(
            subset=["distance_km", "emission_totale_gco2e", "frequence_semaine"]
        )
        .groupBy("service_type", "type_train")
        .agg(
            F.count("*").alias("nb_dessertes"),
            F.sum(F.col("distance_km") * frequency).alias("weekly_km"),
            F.sum(F.col("emission_totale_gco2e") * frequency).alias("weekly_gco2e"),
        )
    )
    grain = (
        F.when(F.grouping("service_type") == 1, "total")
        .when(F.grouping("type_train") == 1, "service")
        .otherwise("type")
    )
    return (
        totals_by_type.rollup("service_type", "type_train")
        .agg(
            grain.alias("grain"), *(F.sum(name).alias(name) for name in metric_columns)
        )
        .filter("nb_dessertes > 0")
        .selectExpr(
            "grain",
            "coalesce(service_type, 'all') as service_type",
            "coalesce(type_train, 'all') as type_train",
            "nb_dessertes",
            "double(weekly_km)",
            "double(weekly_gco2e)",
        )
        .withColumn("gco2e_per_km", F.try_divide("weekly_gco2e", "weekly_km"))
    )


def estimate_coverage(services: DataFrame) -> DataFrame:
    """Estimate distinct stations and direct links per operator, per origin country and overall.

    HyperLogLog sketches are built once per operator and country, then merged for each of the three scopes.
    """
    origins, destinations = (
        distinct_sketch(F.struct(f"gare_{end}", f"pays_{end}")) for end in ENDPOINTS
    )
    sketches = services.groupBy("nom_operateur", "pays_origine").agg(
        F.count("*").alias("nb_dessertes"),
        F.hll_union(origins, destinations).alias("stations"),
        distinct_sketch(F.struct(*STATION_PAIR_KEY)).alias("links"),
    )
    scopes_expr = "stack(3, 'operateur', nom_operateur, 'pays', pays_origine, 'all', 'all') as (scope, label)"
    return (
        sketches.selectExpr("*", scopes_expr)
        .groupBy("scope", "label")
        .agg(
            F.sum("nb_dessertes").alias("nb_dessertes"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("stations", "links")
            ),
        )
    )
