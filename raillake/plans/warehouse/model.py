"""Warehouse table schemas, shared by Parquet storage, the key checks and the database.

Table names are French for country, operator, station, line, data source and service.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from raillake.plans.quality.cleaning import DAY, NIGHT, TRACTION_TYPES
from raillake.plans.quality.history import COUNTS
from raillake.plans.quality.rules import MAX_FREQUENCY, MAX_LENGTH, PRECISION


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, SQL types and constraints. The first column is the primary key.

    In the database, ``times`` columns use the ``time`` type, ``indexed`` columns get an index, and ``unfilled``
    columns are declared because clients expect them, although no source populates them.
    """

    columns: dict[str, str]
    unique: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)
    nullable: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()
    unfilled: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key."""
        return next(iter(self.columns))

    @property
    def database_columns(self) -> dict[str, str]:
        """The columns and their types in the database."""
        return {**self.columns, **dict.fromkeys(self.times, "time"), **self.unfilled}

    def spark_type(self, column: str) -> str:
        """Return the Spark SQL type of a column."""
        return (
            "string"
            if self.columns[column].startswith("varchar")
            else self.columns[column]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {self.spark_type(name)}) as {name}"
                for name in self.columns
            )
        )


def _varchar_type(trip_column: str) -> str:
    return f"varchar({MAX_LENGTH[trip_column]})"


def _decimal_type(trip_column: str) -> str:
    return f"decimal({PRECISION[trip_column]},2)"


# In dependency order: parent tables come before the tables that reference them.
TABLES = {
    "pays": TableSchema({"code_pays": "varchar(2)", "nom_pays": "varchar(100)"}),
    "operateur": TableSchema(
        {"id_operateur": "bigint", "nom_operateur": _varchar_type("agency_name")},
        unique=("nom_operateur",),
        unfilled={"code_pays": "varchar(2) references pays (code_pays)"},
    ),
    "gare": TableSchema(
        {
            "id_gare": "bigint",
            "nom_gare": _varchar_type("origin_stop_name"),
            "code_pays": "varchar(2)",
        },
        unique=("nom_gare", "code_pays"),
        parents={"code_pays": "pays"},
        unfilled={"latitude": "decimal(9,6)", "longitude": "decimal(9,6)"},
    ),
    "ligne": TableSchema(
        {
            "id_ligne": "bigint",
            "nom_ligne": _varchar_type("route_name"),
            "type_train": _varchar_type("train_type"),
            "id_operateur": "bigint",
        },
        unique=("nom_ligne", "id_operateur"),
        parents={"id_operateur": "operateur"},
    ),
    "source_donnees": TableSchema(
        {
            "id_source": "bigint",
            "nom_source": _varchar_type("source_dataset"),
            "date_extraction": "date",
        },
        unique=("nom_source",),
        unfilled={"url_source": "varchar(2000)"},
    ),
    "desserte": TableSchema(
        {
            "trip_id": _varchar_type("trip_id"),
            "id_ligne": "bigint",
            "id_gare_origine": "bigint",
            "id_gare_destination": "bigint",
            "service_type": "varchar(10)",
            "heure_depart": "varchar(5)",
            "heure_arrivee": "varchar(5)",
            "distance_km": _decimal_type("distance_km"),
            "duree_h": _decimal_type("duration_h"),
            "emission_gco2e_pkm": _decimal_type("emission_gco2e_pkm"),
            "emission_totale_gco2e": _decimal_type("total_emission_gco2e"),
            "frequence_semaine": "smallint",
            "traction": "varchar(20)",
            "id_source": "bigint",
        },
        parents={
            "id_ligne": "ligne",
            "id_gare_origine": "gare",
            "id_gare_destination": "gare",
            "id_source": "source_donnees",
        },
        nullable=(
            "distance_km",
            "duree_h",
            "emission_gco2e_pkm",
            "emission_totale_gco2e",
            "frequence_semaine",
            "traction",
        ),
        checks=(
            f"service_type in {DAY, NIGHT}",
            f"traction in {TRACTION_TYPES}",
            "distance_km >= 0",
            "duree_h >= 0",
            f"frequence_semaine between 0 and {MAX_FREQUENCY}",
            "id_gare_origine <> id_gare_destination",
        ),
        times=("heure_depart", "heure_arrivee"),
        indexed=("service_type", "id_gare_origine", "id_gare_destination"),
    ),
}

_QUALITY_METRIC_TYPES = {
    **dict.fromkeys(COUNTS, "bigint"),
    "taux_completude_pct": "decimal(5,2)",
}
QUALITY_LOG_SCHEMA = TableSchema(
    {"id_log": "bigint", "date_execution": "timestamp", **_QUALITY_METRIC_TYPES},
    nullable=tuple(_QUALITY_METRIC_TYPES),
)

# Columns of the denormalised service view.
SERVICE_COLUMNS = (
    "trip_id",
    "nom_ligne",
    "type_train",
    "nom_operateur",
    "gare_origine",
    "pays_origine",
    "nom_pays_origine",
    "gare_destination",
    "pays_destination",
    "nom_pays_destination",
    "service_type",
    "heure_depart",
    "heure_arrivee",
    "distance_km",
    "duree_h",
    "emission_gco2e_pkm",
    "emission_totale_gco2e",
    "frequence_semaine",
    "traction",
    "nom_source",
)
ENDPOINTS = ("origine", "destination")
LINE_KEY = ("nom_ligne", "nom_operateur")
STATION_KEY = ("nom_gare", "code_pays")
STATION_PAIR_KEY = (
    "gare_origine",
    "pays_origine",
    "gare_destination",
    "pays_destination",
)
