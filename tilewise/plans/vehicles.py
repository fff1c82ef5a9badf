"""Vehicle, route and feed-quality reports over the landed position reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tilewise.operators import encounters, journeys
from tilewise.operators import fleet as fleet_op
from tilewise.operators import vehicles as veh
from tilewise.sources.tables import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_reports")


def vehicle_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed of each vehicle between consecutive reports."""
    return veh.vehicle_speeds(_reports(spark, tables_dir))


def run_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance travelled per vehicle run."""
    return veh.run_distances(_reports(spark, tables_dir))


def vehicle_tile_transitions(spark: SparkSession, tables_dir: str, zoom: int = 18) -> DataFrame:
    """How often vehicles move from one zoom-18 tile to another."""
    return veh.vehicle_tile_transitions(_reports(spark, tables_dir), zoom)


def vehicle_dwell_per_tile(spark: SparkSession, tables_dir: str, zoom: int = 18) -> DataFrame:
    """Visits of vehicles to zoom-18 tiles with entry, exit and dwell time."""
    return veh.vehicle_dwell_per_tile(_reports(spark, tables_dir), zoom)


def vehicle_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 5 * 60 * 1000) -> DataFrame:
    """Reporting sessions separated by silences longer than five minutes."""
    return veh.vehicle_sessions(_reports(spark, tables_dir), gap_ms)


def vehicle_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known position and tile of every vehicle."""
    return veh.vehicle_last_position(_reports(spark, tables_dir))


def vehicle_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered positions of each vehicle run."""
    return veh.vehicle_tracks(_reports(spark, tables_dir))


def run_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, reports, tiles and main route of every run."""
    return veh.run_summaries(_reports(spark, tables_dir))


def late_report_audit(spark: SparkSession, tables_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Reports arriving behind their partition's event-time frontier."""
    return veh.late_report_audit(_reports(spark, tables_dir), delay_ms)


def dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports without landing copies and producer retries."""
    return veh.dedupe_reports(_reports(spark, tables_dir))


def reject_out_of_range_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and first problem of every report."""
    return veh.reject_out_of_range_positions(_reports(spark, tables_dir))


def unknown_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting vehicle ids missing from the registry."""
    return fleet_op.unknown_vehicles(_reports(spark, tables_dir), read_table(spark, tables_dir, "fleet_vehicles"))


def unknown_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported route ids missing from the catalogue."""
    return fleet_op.unknown_routes(_reports(spark, tables_dir), read_table(spark, tables_dir, "routes"))


def stale_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-service vehicles silent for more than ten minutes, or never seen."""
    return fleet_op.stale_vehicles(_reports(spark, tables_dir), read_table(spark, tables_dir, "fleet_vehicles"))


def fleet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vehicles and reports per fleet per hour."""
    return fleet_op.fleet_activity(_reports(spark, tables_dir), read_table(spark, tables_dir, "fleet_vehicles"))


def unpredictable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reports flagged not predictable per route and hour."""
    return fleet_op.unpredictable_share(_reports(spark, tables_dir))


def route_vehicle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per route per minute."""
    return fleet_op.route_vehicle_counts(_reports(spark, tables_dir))


def route_tile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct zoom-16 tiles and vehicles per catalogued route."""
    return fleet_op.route_tile_coverage(_reports(spark, tables_dir), read_table(spark, tables_dir, "routes"))


def approx_vehicles_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per reported route."""
    return fleet_op.approx_vehicles_per_route(_reports(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of report age per hour."""
    return fleet_op.arrival_lag_quantiles(_reports(spark, tables_dir))


def predictability_model(spark: SparkSession, tables_dir: str, train_until: str = "2026-05-04 08:00:00",
                         score_from: str = "2026-05-04 08:00:00", score_until: str = "2026-05-04 09:00:00") -> DataFrame:
    """Scores reports of the last hour by their chance of being flagged not predictable.

    The model is trained on earlier reports and saved under the checkpoint folder.
    """
    from tilewise.operators import model
    from tilewise.session import scratch_path
    return model.train_and_score(_reports(spark, tables_dir), read_table(spark, tables_dir, "routes"),
                                 train_until, score_from, score_until,
                                 model_path=scratch_path(spark, "predictability_model"))


def vehicle_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vehicles that come within 50 m and 10 s of each other: convoys, transfers, crowded depots."""
    return encounters.vehicle_encounters(_reports(spark, tables_dir))


def route_headways(spark: SparkSession, tables_dir: str, zoom: int = 18) -> DataFrame:
    """Gaps between consecutive vehicles of one route in the same tile: bunching and holes in the service."""
    return journeys.route_headways(_reports(spark, tables_dir), zoom)


def tile_load_forecast(spark: SparkSession, tables_dir: str, start: str = "2026-05-04 08:00:00",
                       end: str = "2026-05-04 09:00:00") -> DataFrame:
    """Distinct vehicles expected in each zoom-14 tile, five minutes ahead, for every slot of an hour.

    The model is trained on earlier reports and saved under the checkpoint folder.
    """
    from tilewise.operators import forecast
    from tilewise.session import scratch_path
    return forecast.forecast_loads(_reports(spark, tables_dir), dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end),
                                   model_path=scratch_path(spark, "tile_load_model"))


def regular_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's position at each full minute, for playback and models that need an even clock."""
    return journeys.regular_tracks(_reports(spark, tables_dir))


def vehicle_stop_dwell(spark: SparkSession, tables_dir: str, max_speed: float = 3.0) -> DataFrame:
    """Time that vehicles stand still in each watched tile: slow stops, blocked junctions, long layovers."""
    return journeys.stop_dwell(_reports(spark, tables_dir), read_table(spark, tables_dir, "watched_tiles"), max_speed)


def route_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service delivered per route, with subtotals per mode and agency and a grand total, for operator contracts."""
    return fleet_op.route_service_report(_reports(spark, tables_dir), read_table(spark, tables_dir, "routes"))


def curated_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean position table; rejected reports go to a quarantine table beside it."""
    from tilewise.session import scratch_path
    base = scratch_path(spark, "curated_positions")
    fleet_op.write_curated(_reports(spark, tables_dir), read_table(spark, tables_dir, "fleet_vehicles"), read_table(spark, tables_dir, "routes"),
                           f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean")
