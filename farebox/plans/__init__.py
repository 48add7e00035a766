"""Runnable jobs: each reads a folder of Parquet tables and returns its result.

Batch jobs live in :mod:`farebox.plans.batch`, streaming jobs in
:mod:`farebox.plans.streams` and landing-area (CSV) jobs in
:mod:`farebox.plans.landing`. A tables folder holds ``trip_messages.parquet``
(message envelopes), ``taxi_zones.parquet`` and ``trip_csv_lines.parquet``.
"""
