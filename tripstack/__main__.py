"""Command line: run the layer jobs and refresh the dashboard.

    python -m tripstack layer-refresh --trips PATH --zones PATH --bronze-root PATH \\
        --silver-db silver --gold-db gold [--silver-location PATH] [--gold-location PATH] \\
        [--start-at bronze|silver|gold]

Runs bronze, silver and gold in order (or resumes from a later layer) in the
current Spark session, as started by ``spark-submit``, and prints one row
count per written table.

    python -m tripstack refresh-dashboard --gold-db gold [--gold-location PATH]

Replaces the dashboard table by what the stored marts say, and prints it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripstack.plans.layers import LAYERS, LayerConfig, layer_refresh, refresh_dashboard


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripstack")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("layer-refresh", help="run bronze, silver and gold in order")
    refresh.add_argument("--trips", required=True, help="trip Parquet files (path or glob)")
    refresh.add_argument("--zones", required=True, help="zone lookup Parquet")
    refresh.add_argument("--bronze-root", required=True, help="folder for the bronze stores")
    refresh.add_argument("--silver-db", default="silver")
    refresh.add_argument("--gold-db", default="gold")
    refresh.add_argument("--silver-location", default=None)
    refresh.add_argument("--gold-location", default=None)
    refresh.add_argument("--start-at", choices=LAYERS, default="bronze")
    dashboard = sub.add_parser("refresh-dashboard", help="replace the dashboard table from stored marts")
    dashboard.add_argument("--gold-db", default="gold")
    dashboard.add_argument("--gold-location", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripstack-{args.command}").getOrCreate()
    if args.command == "refresh-dashboard":
        panels = refresh_dashboard(spark, args.gold_db, args.gold_location)
        panels.orderBy("panel", "position").show(100, truncate=False)
        return
    cfg = LayerConfig(args.bronze_root, args.silver_db, args.gold_db, args.silver_location, args.gold_location)
    layer_refresh(spark, args.trips, args.zones, cfg, start_at=args.start_at).show(truncate=False)


if __name__ == "__main__":
    main()
