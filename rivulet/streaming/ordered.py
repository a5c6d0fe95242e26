"""Live jobs that need each key's rows in event-time order.

A stream delivers rows as they arrive. Here each key's rows wait in the query's
state until the watermark has passed them, so that nothing earlier can still come,
and are then handed on in order. Results are those of a batch over the same rows,
whatever the order of arrival and wherever the stream was stopped, as long as no row
is later than the tolerated delay. The price is that results come that much later.
Only rows within the delay are held.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.streaming.jobs import _start, once, with_event_time

#: A held row: time, number that decides between equal times, and value.
Row = tuple[int, int, str | None]

#: What a step returns: output rows, what to keep for the next call, and when to call again without new rows.
Result = tuple[list[tuple], object, int | None]

STATE = "times array<long>, seqs array<long>, texts array<string>, kept string"


def in_event_order(rows: DataFrame, key: str, seq: str | Column, value: str | Column, delay: str, schema: str,
                   step: Callable[[list[Row], object, int], Result]) -> DataFrame:
    """Pass each key's rows to ``step`` in the order of ``ts_ms``, then ``seq``.

    ``step`` gets the rows that the watermark has passed since the last call, what
    it kept then (anything that JSON can hold, None at first) and the watermark. It
    may ask to be called when the watermark passes a time, also if the key is idle.
    Output rows begin with the key and follow ``schema``. Rows later than ``delay``
    are dropped.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    numbers = {c.split()[0]: "Int64" for c in schema.split(", ") if c.endswith(" long")}

    def run(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *columns, kept = state.get if state.exists else ([], [], [], None)
        held = list(zip(*columns))
        if not state.hasTimedOut:
            for new in batches:
                held += zip(new["ts_ms"].tolist(), new["seq"].tolist(), [v if isinstance(v, str) else None for v in new["value"]])
        mark = state.getCurrentWatermarkMs()
        ready = sorted((row for row in held if row[0] <= mark), key=lambda row: row[:2])
        held = [row for row in held if row[0] > mark]
        found, kept, wake = step(ready, json.loads(kept) if kept else None, mark)
        if found:
            yield pd.DataFrame([(*group, *row) for row in found], columns=names).astype(numbers)
        if not held and kept is None:
            state.remove()
            return
        state.update((*(list(c) for c in zip(*held)), json.dumps(kept)) if held else ([], [], [], json.dumps(kept)))
        due = [row[0] for row in held] + ([wake] if wake is not None else [])
        if due:
            state.setTimeoutTimestamp(min(due))

    timed = with_event_time(rows, delay).select(
        F.col(key).alias("key"), "ts_ms", (F.col(seq) if isinstance(seq, str) else seq).cast("long").alias("seq"),
        (F.col(value) if isinstance(value, str) else value).alias("value"), "ts")
    return timed.groupBy("key").applyInPandasWithState(run, schema, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def failed_runs(run: int) -> Callable[[list[Row], object, int], Result]:
    """Find ``run`` adjacent failed logins; up to ``run - 1`` of an unfinished run are kept."""
    def step(rows: list[Row], kept: list | None, mark: int) -> Result:
        last, found = kept or [], []
        for ts, seq, kind in rows:
            last = [*last, (seq, ts)][-run:] if kind == "fail" else []
            if len(last) == run:
                found.append((last[0][0], *(t for _, t in last)))
        return found, last[-(run - 1):] or None, None
    return step


def start_login_fail_detect(logins: DataFrame, path: str, checkpoint: str, delay: str = "1 hour",
                            horizon: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Three adjacent failed logins per user in event-time order, each match
    emitted once, with no limit on the time between them. Repeated deliveries
    count once (see :func:`rivulet.streaming.jobs.once`)."""
    unique = once(with_event_time(logins, delay), ["seq"], horizon)
    found = in_event_order(unique, "user_name", "seq", "event_type", delay,
                           "user_name string, first_seq long, first_ts_ms long, second_ts_ms long, third_ts_ms long",
                           failed_runs(3))
    return _start(found, path, checkpoint, lambda b: b, available_now=available_now)


def previous_actions(rows: list[Row], kept: list | None, mark: int) -> Result:
    """Each action with the one before it."""
    before = [kept[0] if kept else None, *(action for _, _, action in rows)]
    return [(seq, prev, action, ts) for (ts, seq, action), prev in zip(rows, before)], [before[-1]], None


def start_behavior_rule_match(actions: DataFrame, rules_path: str, path: str, checkpoint: str, delay: str = "1 hour",
                              horizon: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Alerts when a user's previous and current actions, in event-time order,
    equal the two-step rule in force at that time.

    The rule table at ``rules_path`` is read again for every micro-batch, so a
    rule published there applies from its ``valid_from_ms``.
    """
    from rivulet.operators.joins import as_of_lookup

    unique = once(with_event_time(actions, delay), ["seq"], horizon)
    paired = in_event_order(unique, "user_name", "seq", "action", delay,
                            "user_name string, seq long, prev_action string, action string, ts_ms long", previous_actions)

    def alerts(batch: DataFrame) -> DataFrame:
        rules = batch.sparkSession.read.parquet(rules_path)
        ruled = as_of_lookup(batch, "ts_ms", rules, "valid_from_ms", ["rule_id"], ["action1", "action2"])
        hit = (F.col("prev_action") == F.col("v_action1")) & (F.col("action") == F.col("v_action2"))
        return ruled.where(hit).select("seq", "user_name", "prev_action", "action",
                                       F.col("v_rule_id").alias("rule_id"))

    return _start(paired, path, checkpoint, alerts, available_now=available_now)


def waiting_payments(wait_ms: int) -> Callable[[list[Row], object, int], Result]:
    """Reconcile one order's payments of both sides; at most one of them waits, until ``wait_ms`` after its time."""
    def missing(ts: int, side: str) -> tuple:
        return ("missing_provider", ts, None) if side == "app" else ("missing_app", None, ts)

    def step(rows: list[Row], waiting: list | None, mark: int) -> Result:
        found = []
        for ts, _, side in rows:
            if waiting and waiting[0] + wait_ms < ts:
                found.append(missing(*waiting))
                waiting = None
            if waiting and waiting[1] != side:
                found.append(("matched", *((waiting[0], ts) if side == "provider" else (ts, waiting[0]))))
                waiting = None
            else:
                waiting = [ts, side]
        if waiting and waiting[0] + wait_ms < mark:
            found.append(missing(*waiting))
            waiting = None
        return found, waiting, waiting[0] + wait_ms + 1 if waiting else None
    return step


def start_payment_reconcile_repeated(app: DataFrame, provider: DataFrame, path: str, checkpoint: str, wait_ms: int = 5_000,
                                     delay: str = "1 minute", available_now: bool = True) -> StreamingQuery:
    """Reconcile two payment feeds whose order ids repeat.

    At most one payment waits per order. One of the other side matches it, a newer
    one of the same side replaces it, and a timer reports it missing once
    ``wait_ms`` have passed in event time, also if nothing else comes for that
    order. The waiting payment and its timer survive restarts.
    """
    sides = [with_event_time(feed.select("order_id", "ts_ms", F.lit(name).alias("side")), delay)
             for name, feed in (("app", app), ("provider", provider))]
    found = in_event_order(sides[0].unionByName(sides[1]), "order_id", (F.col("side") == "provider").cast("long"), "side",
                           delay, "order_id string, status string, app_ts_ms long, provider_ts_ms long",
                           waiting_payments(wait_ms))
    return _start(found, path, checkpoint, lambda b: b, available_now=available_now)


def counts_per_period(period_ms: int) -> Callable[[list[Row], object, int], Result]:
    """A running count every ``period_ms`` from a key's first row on, also while nothing comes."""
    def step(rows: list[Row], kept: list | None, mark: int) -> Result:
        if not rows and not kept:
            return [], None, None
        tick, cnt = kept or (rows[0][0] + period_ms, 0)
        found = []
        for ts, _, _ in rows:
            while tick < ts:
                found.append((tick, cnt))
                tick += period_ms
            cnt += 1
        while tick <= mark:
            found.append((tick, cnt))
            tick += period_ms
        return found, [tick, cnt], tick
    return step


def start_periodic_user_pv(clicks: DataFrame, path: str, checkpoint: str, period_ms: int = 10_000, delay: str = "1 minute",
                           available_now: bool = True) -> StreamingQuery:
    """Each user's page views so far, every ``period_ms`` of event time from the
    user's first click on.

    A timer that sets itself again reports idle users too, as long as anyone
    clicks. The counts and the next tick of each user survive restarts.
    """
    found = in_event_order(clicks, "user_name", "seq", F.lit(None).cast("string"), delay,
                           "user_name string, tick_ms long, cnt long", counts_per_period(period_ms))
    return _start(found, path, checkpoint,
                  lambda b: b.select("user_name", F.timestamp_millis("tick_ms").alias("tick_ts"), "cnt"),
                  available_now=available_now)
