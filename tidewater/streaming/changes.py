"""Keyed change detection on a stream, with state that survives restarts.

Each key keeps one fingerprint: the compared values of the last record it emitted.
Rows of a key may reach the state function in several chunks and out of order, so they
are gathered and sorted by the ordering columns first.  A row older than the stored
position is emitted if it differs from the latest, whose place it doesn't take.  State of a key expires after ``expire_after`` of event time past
its last record (finished matches stop changing), which bounds the state store.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def ship_with_tasks() -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _position(row: dict, order: Sequence[str]) -> str:
    """Fixed-width text of the ordering values, so text order equals value order."""
    parts = []
    for c in order:
        v = row[c]
        n = pd.Timestamp(v).value if isinstance(v, (pd.Timestamp,)) or hasattr(v, "isoformat") else int(v)
        parts.append(f"{n:+021d}")
    return "|".join(parts)


def _change_fn(compare: Sequence[str], order: Sequence[str], expire_ms: int, final: dict, final_expire_ms: int):
    def fn(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(chunks), ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values(list(order), kind="mergesort")
        last_fp, last_pos = (state.get if state.exists else (None, None))
        keep = []
        order_values = [rows[c].tolist() for c in order]
        compare_values = [rows[c].tolist() for c in compare]
        for i in range(len(rows)):
            pos = _position({c: vals[i] for c, vals in zip(order, order_values)}, order)
            fp = "|".join("" if pd.isna(vals[i]) else str(vals[i]) for vals in compare_values)
            if last_pos is not None and pos <= last_pos:
                # An older record that comes late is told if it differs, but isn't the latest.
                if pos < last_pos and fp != last_fp:
                    keep.append(i)
                continue
            if fp != last_fp:
                keep.append(i)
                last_fp = fp
            last_pos = pos
        state.update((last_fp, last_pos))
        last = rows.iloc[-1]
        done = bool(final) and all(last[c] == v for c, v in final.items())
        ts = rows[order[0]].max()
        state.setTimeoutTimestamp(int(pd.Timestamp(ts).value // 1_000_000) + (final_expire_ms if done else expire_ms))
        if keep:
            yield rows.iloc[keep]

    return fn


def stream_changes(
    records: DataFrame,
    key: str,
    compare: Sequence[str],
    order: Sequence[str],
    event_time: str,
    watermark: str = "1 hour",
    expire_after_ms: int = 30 * 24 * 3600 * 1000,
    final: dict | None = None,
    final_expire_after_ms: int = 24 * 3600 * 1000,
) -> DataFrame:
    """Emit a record when ``compare`` differs from the key's last emitted record.

    ``order`` must start with the event-time column; the others must be integers.  A
    key whose last record matches ``final`` (for example a finished match) expires after
    ``final_expire_after_ms`` of event time, any other after ``expire_after_ms``.
    """
    ship_with_tasks()
    fn = _change_fn(list(compare), list(order), expire_after_ms, dict(final or {}), final_expire_after_ms)
    return (
        records.withWatermark(event_time, watermark)
        .groupBy(key)
        .applyInPandasWithState(
            fn,
            outputStructType=records.schema,
            stateStructType="fingerprint string, position string",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
