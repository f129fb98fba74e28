"""Keyed stream state for arrival-order and event-time operators.

Arrival-order operators (flood flags, repeated failures, reconciliation)
rely on the stream delivering rows in ``seq`` order across micro-batches;
inside a batch each key's rows are sorted by ``seq``. Every key keeps the
highest ``seq`` it has handled, so a replayed row (same ``seq``), also one
re-delivered after a restart, changes nothing. State is checkpointed with
the query; per key it is a few values, never the key's history.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.time import seconds_to_ts, utc_day
from tidemark.streaming.io import start_batches
from tidemark.streaming.merged import add_batch, newest, read_merged
from tidemark.streaming.shared import entries, grouped, remember

DAY_MS = 86_400_000


def _ms(ts: pd.Series) -> pd.Series:
    """Timestamps to epoch milliseconds, whatever the pandas resolution."""
    return (ts - pd.Timestamp(0)) // pd.Timedelta(milliseconds=1)


def _concat(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(batches)
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


# --- click-flood flags -------------------------------------------------------

FLAG_SCHEMA = ("seq long, user_id long, province string, ad_id long, ts timestamp, day date, "
               "click_no long, status string")


def click_flags(stream: DataFrame, *, threshold: int = 100, retention: str = "30 days") -> DataFrame:
    """Per province, ad and UTC day: number clicks in seq order and flag them
    pass / alert / drop. A key's count is cleared by an event-time timeout
    once the watermark (max time minus ``retention``) passes the day's end."""
    clicks = (stream.select("seq", "user_id", "province", "ad_id", seconds_to_ts("ts").alias("ts"))
              .withColumn("day", F.unix_date(utc_day("ts"))).withWatermark("ts", retention))
    keys = ["province", "ad_id", "day"]

    def fn(key, batches, state: GroupState):
        known, out = entries(state, 3), None
        if not state.hasTimedOut:
            pdf = _concat(batches).sort_values("seq").drop_duplicates([*keys, "seq"])
            last, nos = {k: values[1] for k, values in known.items()}, []
            for seq, *k in zip(pdf["seq"].tolist(), *(pdf[c].tolist() for c in keys), strict=True):
                k = tuple(k)
                new = seq > last.get(k, -1)
                nos.append(known.get(k, (0,))[0] + 1 if new else 0)
                if new:
                    known[k] = nos[-1], seq
            out = pdf.assign(click_no=nos)
        wm = state.getCurrentWatermarkMs()
        known = {k: values for k, values in known.items() if (k[2] + 1) * DAY_MS >= wm}
        remember(state, known, 3)
        if known:
            state.setTimeoutTimestamp(max((min(k[2] for k in known) + 1) * DAY_MS, wm + 1))
        if out is not None:
            yield out.loc[out["click_no"] > 0, ["seq", "user_id", "province", "ad_id", "ts", "day", "click_no"]]

    numbered = grouped(clicks, *keys).applyInPandasWithState(
        fn, "seq long, user_id long, province string, ad_id long, ts timestamp, day int, click_no long",
        "provinces array<string>, ad_ids array<long>, days array<int>, click_nos array<long>, last_seqs array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    status = F.when(F.col("click_no") < threshold, "pass").when(F.col("click_no") == threshold, "alert").otherwise("drop")
    return numbered.withColumns({"day": F.date_from_unix_date("day"), "status": status})


# --- repeated failed logins ----------------------------------------------------

ALERT_SCHEMA = "user_id string, seq long, ts long, prev_seq long, prev_ts long, ip string"
FAILURE_STATE = "user_ids array<string>, last_seqs array<long>, last_times array<long>"


def repeated_failures(stream: DataFrame, *, within_s: int = 2) -> DataFrame:
    """Per account, failures in seq order; alert when a failure's time minus
    the previous failure's is at most ``within_s`` (signed). An account's
    state is the seq and time of its last failure."""
    # Accounts are sent as text: numbers with nulls would reach pandas as floating point.
    fails = stream.where((F.col("event_type") == "fail") & F.col("seq").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"), "seq", F.unix_micros(seconds_to_ts("ts")).alias("ts"), "ip")
    within = within_s * 1_000_000

    def fn(key, batches, state: GroupState):
        known, new, out = entries(state), _concat(batches), []
        rows = zip(*(new[c].tolist() for c in ("seq", "user_id", "ts", "ip")), strict=True)
        for seq, user, ts, ip in sorted(rows, key=itemgetter(0)):
            last_seq, last_ts = known.get(user, (-1, None))
            if seq <= last_seq:
                continue
            ts = None if pd.isna(ts) else int(ts)
            if ts is not None and last_ts is not None and ts - last_ts <= within:
                out.append((user, seq, ts, last_seq, last_ts, ip))
            known[user] = seq, ts
        remember(state, known)
        if out:
            yield pd.DataFrame(out, columns=["user_id", "seq", "ts", "prev_seq", "prev_ts", "ip"])

    alerts = grouped(fails, "user_id").applyInPandasWithState(fn, ALERT_SCHEMA, FAILURE_STATE, "append", GroupStateTimeout.NoTimeout)
    return alerts.withColumns({"user_id": F.col("user_id").cast("long"), "ts": F.timestamp_micros("ts"), "prev_ts": F.timestamp_micros("prev_ts")})


# --- payment / receipt reconciliation ----------------------------------------

PAIR_SCHEMA = "tx_id string, order_seq long, receipt_seq long, order_id string, pay_ts long, receipt_ts long, pay_channel string"
WAIT_STATE = "tx_ids array<string>, last_seqs array<long>, sides array<string>, seqs array<long>, times array<long>, owns array<string>"


def reconcile_pairs(rows: DataFrame) -> DataFrame:
    """One-to-one pairing per transaction with one waiting slot, over a tagged
    stream of payments (side 'order') and receipts (side 'receipt') in seq
    order. A transaction's state is its last seq and the waiting row."""
    own = F.when(F.col("side") == "order", F.col("order_id").cast("string")).otherwise(F.col("pay_channel"))
    rows = rows.select("tx_id", "side", "seq", F.unix_micros("ts").alias("ts"), own.alias("own"))

    def fn(key, batches, state: GroupState):
        known = entries(state)
        last = {tx: values[0] for tx, values in known.items()}
        new = _concat(batches)[["tx_id", "side", "seq", "ts", "own"]].sort_values("seq").drop_duplicates(["tx_id", "side", "seq"])
        out = []
        for tx, side, *row in new.itertuples(index=False, name=None):
            if row[0] <= last.get(tx, -1):
                continue
            _, w_side, *waiting = known.get(tx, (None, None))
            if w_side is None or w_side == side:
                known[tx] = (row[0], side, *row)
            else:
                order, receipt = (row, waiting) if side == "order" else (waiting, row)
                out.append((tx, order[0], receipt[0], order[2], order[1], receipt[1], receipt[2]))
                known[tx] = (row[0], None, None, None, None)
        remember(state, known)
        if out:
            yield pd.DataFrame(out, columns=["tx_id", "order_seq", "receipt_seq", "order_id", "pay_ts", "receipt_ts", "pay_channel"])

    pairs = grouped(rows, "tx_id").applyInPandasWithState(fn, PAIR_SCHEMA, WAIT_STATE, "append", GroupStateTimeout.NoTimeout)
    return pairs.withColumns({"order_id": F.col("order_id").cast("long"), "pay_ts": F.timestamp_micros("pay_ts"), "receipt_ts": F.timestamp_micros("receipt_ts")})


def tagged_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and receipts as one tagged stream (columns of either side)."""
    pays = orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select(
        "tx_id", F.lit("order").alias("side"), "seq", "order_id", seconds_to_ts("ts").alias("ts"),
        F.lit(None).cast("string").alias("pay_channel"))
    recs = receipts.select("tx_id", F.lit("receipt").alias("side"), "seq", F.lit(None).cast("long").alias("order_id"),
                           seconds_to_ts("ts").alias("ts"), "pay_channel")
    return pays.unionByName(recs)


# --- windows that survive restarts ---------------------------------------------

WINDOW_SCHEMA = "sensor_id string, window_start long, readings long, level_sum long"


def window_totals(stream: DataFrame, *, size_s: int = 7) -> DataFrame:
    """Per sensor and tumbling window: readings and level total, updated as
    rows arrive, however late (no watermark: a window stays open). Replays
    are recognized by seq (delivery in seq order)."""
    size_us = size_s * 1_000_000
    us = F.unix_micros(seconds_to_ts("ts"))
    rows = stream.select("seq", "sensor_id", F.coalesce(F.col("level").cast("long"), F.lit(0)).alias("level"), (us - F.pmod(us, F.lit(size_us))).alias("window_start"))

    def fn(key, batches, state: GroupState):
        known, changed = entries(state, 2), {}
        last = {k: values[2] for k, values in known.items()}
        pdf = _concat(batches).sort_values("seq").drop_duplicates(["sensor_id", "window_start", "seq"])
        for sensor, start, seq, level in zip(*(pdf[c].tolist() for c in ("sensor_id", "window_start", "seq", "level")), strict=True):
            k = sensor, start
            if seq > last.get(k, -1):
                readings, total, _ = known.get(k, (0, 0, -1))
                known[k] = changed[k] = readings + 1, total + level, seq
        remember(state, known, 2)
        if changed:
            yield pd.DataFrame([(*k, *values[:2]) for k, values in changed.items()], columns=["sensor_id", "window_start", "readings", "level_sum"])

    totals = grouped(rows, "sensor_id", "window_start").applyInPandasWithState(
        fn, WINDOW_SCHEMA, "sensor_ids array<string>, starts array<long>, readings array<long>, level_sums array<long>, last_seqs array<long>", "update",
        GroupStateTimeout.NoTimeout)
    return totals.select("sensor_id", F.timestamp_micros("window_start").alias("window_start"), F.timestamp_micros(F.col("window_start") + size_us).alias("window_end"),
                         "readings", "level_sum")


def start_window_totals(stream: DataFrame, table: str, checkpoint: str, *, size_s: int = 7) -> StreamingQuery:
    """Keep the latest totals of every window in ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.withColumn("version", F.lit(batch_id)), table, batch_id, newest("sensor_id", "window_start"))

    return start_batches(window_totals(stream, size_s=size_s), handle, checkpoint, mode="update")


def read_window_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table, newest("sensor_id", "window_start")).drop("version")


# --- event-time failed-login pattern -----------------------------------------

PATTERN_SCHEMA = "user_id string, first_seq long, first_ts long, second_seq long, second_ts long"
ATTEMPT_STATE = "user_ids array<string>, seqs array<long>, times array<long>, fails array<boolean>, released array<boolean>"


def fail_pairs_in_time(stream: DataFrame, *, delay: str = "10 seconds", within_ms: int = 2000) -> DataFrame:
    """Two adjacent attempts of an account in event-time order, both failures,
    less than ``within_ms`` apart. Attempts wait until the watermark passes
    them, then are released in (ts, seq) order and compared with the account's
    last released attempt, which is kept."""
    rows = stream.select("user_id", "seq", seconds_to_ts("ts").alias("ts"), (F.col("event_type") == "fail").alias("fail")).withWatermark("ts", delay).select(
        F.col("user_id").cast("string").alias("user_id"), "seq", "ts", F.unix_millis("ts").alias("ms"), F.coalesce("fail", F.lit(False)).alias("fail")).where("ms IS NOT NULL")

    def fn(key, batches, state: GroupState):
        attempts = entries(state, 2)
        if not state.hasTimedOut:
            for batch in batches:
                for user, seq, t, fail in zip(*(batch[c].tolist() for c in ("user_id", "seq", "ms", "fail")), strict=True):
                    attempts.setdefault((user, seq), (t, fail, False))
        wm, last, waiting, out = state.getCurrentWatermarkMs(), {}, {}, []
        for (user, seq), (t, fail, released) in sorted(attempts.items(), key=lambda a: (not a[1][2], a[1][0], a[0][1])):
            if not released and t >= wm:
                waiting[user, seq] = t, fail, False
                continue
            if not released and fail and user in last:
                before, at, failed = last[user]
                if failed and t - at < within_ms:
                    out.append((user, before, at, seq, t))
            last[user] = seq, t, fail
        remember(state, {(user, seq): (t, fail, True) for user, (seq, t, fail) in last.items()} | waiting, 2)
        if waiting:
            state.setTimeoutTimestamp(min(t for t, _, _ in waiting.values()) + 1)
        if out:
            yield pd.DataFrame(out, columns=["user_id", "first_seq", "first_ts", "second_seq", "second_ts"])

    pairs = grouped(rows, "user_id").applyInPandasWithState(fn, PATTERN_SCHEMA, ATTEMPT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return pairs.withColumns({"user_id": F.col("user_id").cast("long"), "first_ts": F.timestamp_millis("first_ts"), "second_ts": F.timestamp_millis("second_ts")})


# --- order timeouts ----------------------------------------------------------

TIMEOUT_SCHEMA = "order_id long, status string, create_ts long, pay_ts long, latency_s long, reported_at long"
ORDER_STATE = "order_ids array<long>, creates array<long>, pays array<long>, reported array<string>, due array<long>"


def order_deadlines(stream: DataFrame, *, timeout_s: int = 900, retention_s: int = 3600,
                    delay_s: int = 60, accept_s: int = 900) -> DataFrame:
    """Per order: report 'paid' as soon as a pay follows its create within the
    timeout, 'unpaid' when the watermark passes the deadline, a 'paid' or
    'paid_late' correction when the pay arrives within ``retention_s`` after that, and
    'orphan_pay' when a pay has no create by the end of the retention.

    The deadline counts as passed once the highest time seen is ``delay_s``
    beyond it. Events up to ``accept_s`` behind that time still reach the state
    and correct what was reported; older ones are discarded."""
    ev = stream.where(F.col("event_type").isin("create", "pay")).select(
        "order_id", "event_type", seconds_to_ts("ts").alias("ts")).withWatermark("ts", f"{accept_s} seconds")
    t_ms, r_ms = timeout_s * 1000, retention_s * 1000
    ahead = (accept_s - delay_s) * 1000

    def row(oid, status, c, p, at):
        return (oid, status, c, p, None if c is None or p is None else (p - c) // 1000, at)

    def fn(key, batches, state: GroupState):
        known, touched, out = entries(state), set(), []
        wm = state.getCurrentWatermarkMs() + ahead
        if not state.hasTimedOut:
            new = _concat(batches)
            for oid, kind, t in zip(new["order_id"].tolist(), new["event_type"], _ms(new["ts"]).tolist(), strict=True):
                c, p, reported, due = known.get(oid, (None, None, None, None))
                if kind == "create":
                    c = t if c is None else min(c, t)
                else:
                    p = t if p is None else min(p, t)
                known[oid] = c, p, reported, due
                touched.add(oid)
        for oid in touched:
            c, p, reported, _ = known[oid]
            if c is not None and p is not None and reported in (None, "unpaid"):
                reported = "paid" if p - c < t_ms else "paid_late"
                out.append(row(oid, reported, c, p, max(p, c)))
            known[oid] = c, p, reported, None
        for oid in [oid for oid, values in known.items() if values[3] is not None and values[3] < wm]:
            c, p, reported, _ = known[oid]
            if c is None:
                out.append(row(oid, "orphan_pay", c, p, wm))
            elif p is None and reported is None:
                out.append(row(oid, "unpaid", c, p, c + t_ms))
                reported = "unpaid"
            known[oid] = c, p, reported, None
            if c is None or wm >= c + t_ms + r_ms:
                del known[oid]
        for oid, (c, p, reported, due) in known.items():
            if due is None:
                due = p + r_ms if c is None else c + t_ms if reported is None else c + t_ms + r_ms
                known[oid] = c, p, reported, max(due, wm + 1)
        remember(state, known)
        if known:
            state.setTimeoutTimestamp(max(min(values[3] for values in known.values()), wm + 1) - ahead)
        if out:
            yield pd.DataFrame(out, columns=TIMEOUT_COLS).astype({c: "Int64" for c in TIMEOUT_COLS[2:]})

    found = grouped(ev, "order_id").applyInPandasWithState(
        fn, TIMEOUT_SCHEMA, ORDER_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.withColumns({c: F.timestamp_millis(c) for c in ("create_ts", "pay_ts", "reported_at")})


TIMEOUT_COLS = ["order_id", "status", "create_ts", "pay_ts", "latency_s", "reported_at"]


# --- running aggregates in arrival order ---------------------------------------

#: Rows handed back at once, so that a key with very many rows needs no large buffer.
PIECE = 100_000


def _running(codes: np.ndarray, numbers: np.ndarray, known: np.ndarray, before: list[tuple]) -> tuple[tuple, np.ndarray]:
    """Running count, sum and maximum of the known ``numbers`` of each key, and
    where a key has had none. Rows are sorted by ``codes``, which are places in
    ``before``: what each key had until now."""
    counts, sums, tops = (np.array([values[i] or 0 for values in before], np.int64)[codes] for i in range(3))
    had = np.array([values[1] is not None for values in before])[codes]
    least = np.iinfo(np.int64).min
    groups = pd.DataFrame({"n": 1, "known": known.astype(np.int64), "sum": np.where(known, numbers, 0), "top": np.where(known, numbers, least)}).groupby(codes)
    seen = groups[["n", "known", "sum"]].cumsum()
    highest = np.maximum(groups["top"].cummax().to_numpy(), np.where(had, tops, least))
    return (counts + seen["n"].to_numpy(), sums + seen["sum"].to_numpy(), highest), ~had & (seen["known"].to_numpy() == 0)


def running_totals(stream: DataFrame, key: str, value: str | None, *, seq: str = "seq",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row with its key's running count, sum and maximum of ``value``
    (nulls skipped) in seq order. State per key: those three and the last
    seq, so replays count once."""
    cols = list(dict.fromkeys([seq, key, *keep] + ([value] if value else [])))
    # A column with nulls would reach pandas as floating point, which is inexact above 2**53.
    number = F.coalesce(F.col(value), F.lit(0)) if value else F.lit(0)
    rows = stream.select(*cols, number.cast("long").alias("_number"), (F.col(value).isNotNull() if value else F.lit(True)).alias("_known"))
    fields = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    out_schema = ", ".join([f"{c} {fields[c]}" for c in cols]
                           + ["count_so_far long", "sum_so_far long", "max_so_far long"])

    def fn(_, batches, state: GroupState):
        known, pdf = entries(state), _concat(batches)
        codes, names = pd.factorize(pdf[key], use_na_sentinel=False)
        names, seqs = names.tolist(), pdf[seq].to_numpy()
        before = [known.get(k, (0, None, None, -1)) for k in names]
        order = np.lexsort((seqs, codes))
        codes, seqs = codes[order], seqs[order]
        new = seqs > np.array([values[3] for values in before], np.int64)[codes]
        new[1:] &= (codes[1:] != codes[:-1]) | (seqs[1:] != seqs[:-1])
        if not new.any():
            return
        codes, seqs, rows = codes[new], seqs[new], pdf.iloc[order[new]]
        totals, unknown = _running(codes, rows["_number"].to_numpy(), rows["_known"].to_numpy(bool), before)
        for i in np.flatnonzero(np.append(codes[1:] != codes[:-1], True)).tolist():
            n, total, top = (int(x[i]) for x in totals)
            known[names[codes[i]]] = (n, None, None, int(seqs[i])) if unknown[i] else (n, total, top, int(seqs[i]))
        remember(state, known)
        if value:
            rows = rows.assign(**{value: rows["_number"].astype("Int64").where(rows["_known"])})
        nulls = np.zeros(len(rows), bool), unknown, unknown
        out = rows[cols].assign(**{c: pd.arrays.IntegerArray(x, m) for c, x, m in zip(("count_so_far", "sum_so_far", "max_so_far"), totals, nulls, strict=True)})
        for start in range(0, len(out), PIECE):
            yield out.iloc[start:start + PIECE]

    kept = f"keys array<{fields[key]}>, counts array<long>, totals array<long>, tops array<long>, last_seqs array<long>"
    return grouped(rows, key).applyInPandasWithState(fn, out_schema, kept, "append", GroupStateTimeout.NoTimeout)


# --- message-bus records, once per (partition, offset) -----------------------


def once_per_offset(stream: DataFrame, *, partition: str = "partition", offset: str = "offset") -> DataFrame:
    """Records of a bus that delivers each partition in offset order, each
    (partition, offset) passed on once: per partition the state is the highest
    offset handed on, so re-deliveries, also after a restart, are dropped."""
    fields = {f.name: f.dataType.simpleString() for f in stream.schema.fields}
    schema = ", ".join(f"{c} {t}" for c, t in fields.items())

    def fn(key, batches, state: GroupState):
        (last,) = state.get if state.exists else (-1,)
        pdf = _concat(batches).sort_values(offset).drop_duplicates(offset)
        pdf = pdf[pdf[offset] > last]
        if pdf.empty:
            return
        state.update((int(pdf[offset].iloc[-1]),))
        yield pdf

    return stream.groupBy(partition).applyInPandasWithState(fn, schema, "last_offset long", "append",
                                                            GroupStateTimeout.NoTimeout)
