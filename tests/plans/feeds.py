"""Helpers for writing synthetic market data as the four source feeds."""

import json

from spotwatt.market import NEIGHBORS, WEATHER_COLUMNS
from tests.support import append_to_table


def build_feed_rows(market_pdf):
    """Return feed rows, keyed by table, that ingest back into the market data. The first zone supplies neighbour prices."""
    rows = market_pdf.to_dict("records")
    prices = [
        {"zone": row["zone"], "ts": row["ts"], "price": row["price"]} for row in rows
    ]
    prices += [
        {"zone": zone, "ts": row["ts"], "price": row[column]}
        for zone, column in NEIGHBORS.items()
        for row in rows
        if row["zone"] == rows[0]["zone"]
    ]
    generation = [
        {
            "zone": row["zone"],
            "ts": row["ts"],
            "technology": technology,
            "forecast_mw": row[column],
        }
        for technology, column in (
            ("Solar", "solar_forecast"),
            ("Wind Onshore", "wind_forecast"),
        )
        for row in rows
    ]
    payloads = [
        {"zone": zone, "body": json.dumps({"hourly": _hourly_lists(zone_pdf)})}
        for zone, zone_pdf in market_pdf.groupby("zone")
    ]
    tables = {
        "price_feed": prices,
        "load_feed": rows,
        "generation_feed": generation,
        "weather_payloads": payloads,
    }
    return {
        name: [row | {"seq": seq} for seq, row in enumerate(table)]
        for name, table in tables.items()
    }


def write_feeds(data_dir, market_pdf, without=()):
    """Write the market data as one file per feed, skipping the tables named in ``without``."""
    for table_name, rows in build_feed_rows(market_pdf).items():
        if table_name not in without:
            append_to_table(data_dir, table_name, rows)


def _hourly_lists(zone_pdf):
    return {
        "time": list(zone_pdf["ts"].dt.strftime("%Y-%m-%dT%H:%M")),
        **{column: list(zone_pdf[column]) for column in WEATHER_COLUMNS},
    }
