"""Every named job of the library, and the SQL that states a job's result
where one exists.  Used by the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import counters, delays, exports, feed, kept, live, reports, trips

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "ingest_flights": feed.ingest_flights,
    "rejected_lines": feed.rejected_lines,
    "feed_values": feed.feed_values,
    "feed_quality": feed.feed_quality,
    "explode_endpoints": feed.explode_endpoints,
    "airport_traffic": delays.airport_traffic,
    "top_airports": delays.top_airports,
    "carrier_arrival_totals": delays.carrier_arrival_totals,
    "top_carriers": delays.top_carriers,
    "weekday_arrival_totals": delays.weekday_arrival_totals,
    "weekday_ranking": delays.weekday_ranking,
    "weekday_ranking_iso": delays.weekday_ranking_iso,
    "origin_carrier_totals": delays.origin_carrier_totals,
    "origin_dest_totals": delays.origin_dest_totals,
    "route_carrier_totals": delays.route_carrier_totals,
    "route_carrier_share": delays.route_carrier_share,
    "top_carriers_by_origin": delays.top_carriers_by_origin,
    "top_destinations_by_origin": delays.top_destinations_by_origin,
    "top_carriers_by_route": delays.top_carriers_by_route,
    "attach_airport_names": delays.attach_airport_names,
    "attach_carrier_names": delays.attach_carrier_names,
    "top_airports_named": delays.top_airports_named,
    "top_carriers_named": delays.top_carriers_named,
    "top_carriers_by_origin_named": delays.top_carriers_by_origin_named,
    "trip_request_parse": trips.trip_request_parse,
    "trip_candidate_legs": trips.trip_candidate_legs,
    "trip_options": trips.trip_options,
    "best_itinerary": trips.best_itinerary,
    "best_itinerary_all": trips.best_itinerary_all,
    "best_itinerary_window": trips.best_itinerary_window,
    "select_legs": trips.select_legs,
    "merge_totals": counters.merge_totals,
    "counter_averages": counters.counter_averages,
    "counter_ranking_origin_carrier": counters.counter_ranking_origin_carrier,
    "counter_ranking_origin_dest": counters.counter_ranking_origin_dest,
    "counter_ranking_route_carrier": counters.counter_ranking_route_carrier,
    "origin_lookup": counters.origin_lookup,
    "destination_lookup": counters.destination_lookup,
    "route_lookup": counters.route_lookup,
    "counter_compaction": counters.counter_compaction,
    "export_folder_scan": exports.export_folder_scan,
    "snapshot_table_load": exports.snapshot_table_load,
    "leg_table_load": exports.leg_table_load,
    "snapshot_top_k": exports.snapshot_top_k,
    "snapshot_lookup": exports.snapshot_lookup,
    "trip_options_from_legs": exports.trip_options_from_legs,
    "best_itinerary_from_legs": exports.best_itinerary_from_legs,
    "ontime_report": reports.ontime_report,
    "late_arrivals": reports.late_arrivals,
    "counter_reconciliation": reports.counter_reconciliation,
    "trip_carrier_guide": reports.trip_carrier_guide,
    "reliable_rankings": reports.reliable_rankings,
    "carrier_head_to_head": reports.carrier_head_to_head,
    "missed_connections": reports.missed_connections,
    "arrival_delay_forecast": reports.arrival_delay_forecast,
    "export_load_ledger": kept.export_load_ledger,
}

STREAM_JOBS: dict[str, Job] = {
    "ingest_flights_stream": live.ingest_flights_stream,
    "top_airports_live": live.top_airports_live,
    "top_carriers_live": live.top_carriers_live,
    "weekday_ranking_live": live.weekday_ranking_live,
    "live_ranking_history": live.live_ranking_history,
    "airport_traffic_stream": live.airport_traffic_stream,
    "carrier_totals_stream": live.carrier_totals_stream,
    "origin_carrier_counter_stream": live.origin_carrier_counter_stream,
    "origin_dest_counter_stream": live.origin_dest_counter_stream,
    "route_carrier_counter_stream": live.route_carrier_counter_stream,
    "batch_delta_export": live.batch_delta_export,
    "counter_path_end_to_end": live.counter_path_end_to_end,
    "origin_carrier_snapshot_stream": live.origin_carrier_snapshot_stream,
    "origin_dest_snapshot_stream": live.origin_dest_snapshot_stream,
    "route_carrier_snapshot_stream": live.route_carrier_snapshot_stream,
    "snapshot_path_end_to_end": live.snapshot_path_end_to_end,
    "trip_leg_capture_stream": live.trip_leg_capture_stream,
    "trip_search_end_to_end": live.trip_search_end_to_end,
    "trip_leg_export_stream": live.trip_leg_export_stream,
    "current_flights": kept.current_flights,
    "daily_delay_summary": kept.daily_delay_summary,
    "live_totals_from_archive": kept.live_totals_from_archive,
    "delay_percentiles": kept.delay_percentiles,
    "trip_answers_live": kept.trip_answers_live,
}

JOBS: dict[str, Job] = {**BATCH_JOBS, **STREAM_JOBS}

_MODULES = (feed, delays, trips, counters, exports, kept, live, reports)


def job_sql(name: str) -> str | None:
    """The SQL stating job ``name``'s result over the input tables, if any."""
    for module in _MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None and name in JOBS:
            return sql
    return None
