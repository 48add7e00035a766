"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from farebox.schemas import ENVELOPE_SCHEMA

EPOCH = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def envelope_rows(payloads, topic="taxi-trips", start_offset=0):
    """Envelope tuples for raw payloads (bytes, str, dict or None)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            p = json.dumps(p).encode("utf-8")
        elif isinstance(p, str):
            p = p.encode("utf-8")
        value = bytearray(p) if p is not None else None
        rows.append((None, value, topic, 0, start_offset + i, EPOCH + dt.timedelta(seconds=i), 0))
    return rows


def envelopes(spark, payloads, topic="taxi-trips"):
    return spark.createDataFrame(envelope_rows(payloads, topic), ENVELOPE_SCHEMA)


def write_batches(spark, folder, batches, topic="taxi-trips", first_index=0):
    """Write one envelope Parquet file per batch with rising modification times.

    Batches are numbered from ``first_index``, so later calls add new files
    after the ones already there.
    """
    os.makedirs(folder, exist_ok=True)
    offset = first_index * 1000
    for i, payloads in enumerate(batches, start=first_index):
        tmp = os.path.join(folder, f"_tmp_{i}")
        rows = envelope_rows(payloads, topic, offset)
        offset += len(rows)
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        target = os.path.join(folder, f"batch_{i:03d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        stamp = 1_700_000_000 + i * 10
        os.utime(target, (stamp, stamp))


def trip(**fields):
    """A trip message payload: the given fields as strings."""
    return {k: v for k, v in fields.items()}
