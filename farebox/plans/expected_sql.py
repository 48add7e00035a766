"""DuckDB SQL that states what each job returns, used to test the Spark jobs.

Each ``<job>.sql`` file beside this module is one query over views named
after the tables (``trip_messages``, ``taxi_zones``, ``trip_csv_lines``).
Shared steps (decoding, parsing, typing) are written once in
``typed_trips.sql`` and spliced in as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE_MARK = "-- uses: typed_trips"


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _expand(text: str) -> str:
    """Splice the shared prelude in front of a query that starts with the ``uses`` mark.

    The query's own text follows the prelude's last common table expression:
    either more of them (starting with a comma) or the final SELECT.
    """
    if text.lstrip().startswith(_PRELUDE_MARK):
        body = text.split("\n", 1)[1]
        prelude = _read("typed_trips").rstrip().rstrip(";")
        return f"WITH {prelude}\n{body.lstrip()}"
    return text


# Jobs whose final result equals another job's, so they share its SQL.
SAME_RESULT_AS = {
    "running_ride_counts": "rides_by_passenger_count",
    "running_distance_distribution": "distance_distribution",
    "running_duration_distribution": "duration_distribution",
    "running_amount_distribution": "amount_distribution",
    "running_payment_distribution": "payment_distribution",
    "sliding_window_counts_update": "sliding_window_counts",
    "sliding_window_counts_complete": "sliding_window_counts",
    "archive_enriched_trips": "enrich_trip_messages",
}


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB query, for every job that has one."""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.stem == "typed_trips":
            continue
        out[path.stem] = _expand(path.read_text()).strip().rstrip(";")
    for job, same in SAME_RESULT_AS.items():
        out[job] = out[same]
    return out
