"""Results that follow their events however late these come.

No watermark discards anything here. Each order or transaction keeps what is
needed to judge it again, a few values, and passes on what an event changes.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.plans.orders import CREATE, ORPHAN_PAY, PAID, PAID_LATE, PAY, TIMEOUT, UNPAID
from tidemark.streaming.io import start_batches
from tidemark.streaming.merged import add_batch, newest, read_merged
from tidemark.streaming.shared import entries, grouped, remember

# --- hourly order counts ---------------------------------------------------------

CHANGES = "hour long, status string, due long, orders long, latency long"


def _place(created: int | None, paid: int | None, timeout: int) -> tuple:
    """Where an order counts: its hour, its status, from when on, and its latency."""
    if paid is None:
        return created - created % 3600, UNPAID, created + timeout, 0
    if created is None:
        return paid - paid % 3600, ORPHAN_PAY, None, 0
    return created - created % 3600, PAID if paid - created < timeout else PAID_LATE, None, paid - created


def order_count_changes(events: DataFrame, *, timeout: int = TIMEOUT) -> DataFrame:
    """What each batch adds to and takes from the counts per hour and status.

    An order counts once: when an event moves it, its old place loses it. An
    unpaid order is ``due`` at its deadline and counts from then on.
    """
    def change(key, batches, state):
        known, before, rows = entries(state), {}, []
        for batch in batches:
            for order, kind, ts in zip(batch["order_id"].tolist(), batch["event_type"], batch["ts"].tolist(), strict=True):
                times = list(known.get(order, (None, None)))
                before.setdefault(order, tuple(times))
                side = int(kind == PAY)
                times[side] = ts if times[side] is None else min(times[side], ts)
                known[order] = tuple(times)
        for order, times in before.items():
            if known[order] != times:
                rows.append((*_place(*known[order], timeout), 1))
                if times != (None, None):
                    rows.append((*_place(*times, timeout), -1))
        if rows:
            remember(state, known)
            yield pd.DataFrame({"hour": [r[0] for r in rows], "status": [r[1] for r in rows], "due": pd.array([r[2] for r in rows], "Int64"),
                                "orders": [r[4] for r in rows], "latency": [r[3] * r[4] for r in rows]})

    rows = events.where(F.col("event_type").isin(CREATE, PAY)).select("order_id", "event_type", "ts")
    return grouped(rows, "order_id").applyInPandasWithState(
        change, CHANGES, "order_ids array<long>, created array<long>, paid array<long>", "append", GroupStateTimeout.NoTimeout)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("hour", "status", "due").agg(F.sum("orders").alias("orders"), F.sum("latency").alias("latency")).where("orders <> 0 OR latency <> 0")


def start_order_counts(events: DataFrame, table: str, checkpoint: str, *, timeout: int = TIMEOUT) -> StreamingQuery:
    """Keep the hourly counts of orders by status in ``table``."""
    return start_batches(order_count_changes(events, timeout=timeout), lambda batch, i: add_batch(batch, table, i, _summed), checkpoint)


def read_order_counts(spark: SparkSession, table: str, now: int | None = None) -> DataFrame:
    """The counts as of ``now`` (epoch seconds); without it, every deadline counts as passed."""
    changes = read_merged(spark, table, _summed)
    if now is not None:
        changes = changes.where(F.col("due").isNull() | (F.col("due") <= now))
    counts = changes.groupBy("hour", "status").agg(F.sum("orders").alias("orders"), F.sum("latency").alias("latency")).where("orders > 0")
    latency = F.when(F.col("status").isin(PAID, PAID_LATE), F.col("latency") / F.col("orders"))
    return counts.select(F.timestamp_seconds("hour").alias("hour_start"), "status", "orders", latency.alias("avg_latency_s"))


# --- creations with their first payment --------------------------------------------

MATCHES = "order_id long, create_seq long, create_ts long, pay_seq long, pay_ts long, tx_id string"


def _first_payments(events: dict, timeout: int) -> dict:
    """Each creation with the first payment after it, if in time. ``events`` maps seq to (ts, is_pay, tx_id)."""
    found, payment = {}, None
    for seq, (ts, is_pay, tx_id) in sorted(events.items(), key=lambda e: (e[1][0], e[0]), reverse=True):
        if is_pay:
            payment = seq, ts, tx_id
        elif payment and payment[1] - ts < timeout:
            found[seq] = (ts, *payment)
    return found


def paid_pattern_changes(events: DataFrame, *, timeout: int = TIMEOUT) -> DataFrame:
    """Matches that a batch adds, changes or, with a null ``pay_seq``, withdraws."""
    def change(key, batches, state):
        orders, before, rows = defaultdict(dict), {}, []
        for (order, seq), event in entries(state, 2).items():
            orders[order][seq] = event
        for batch in batches:
            for order, seq, ts, kind, tx_id in zip(*(batch[c].tolist() for c in ("order_id", "seq", "ts", "event_type", "tx_id")), strict=True):
                if order not in before:
                    before[order] = _first_payments(orders[order], timeout)
                orders[order].setdefault(seq, (ts, kind == PAY, tx_id))
        remember(state, {(order, seq): event for order, events in orders.items() for seq, event in events.items()}, 2)
        for order, old in before.items():
            new = _first_payments(orders[order], timeout)
            rows += [(order, seq, *new.get(seq, (None,) * 4)) for seq in old.keys() | new.keys() if old.get(seq) != new.get(seq)]
        if rows:
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in MATCHES.split(", ")])
            yield out.astype({"create_ts": "Int64", "pay_seq": "Int64", "pay_ts": "Int64"})

    rows = events.where(F.col("event_type").isin(CREATE, PAY)).select("order_id", "seq", "event_type", "tx_id", "ts")
    return grouped(rows, "order_id").applyInPandasWithState(
        change, MATCHES, "order_ids array<long>, seqs array<long>, times array<long>, pays array<boolean>, txs array<string>", "append", GroupStateTimeout.NoTimeout)


def start_paid_pattern(events: DataFrame, table: str, checkpoint: str, *, timeout: int = TIMEOUT) -> StreamingQuery:
    """Keep every creation that was paid in time in ``table``, with its first payment."""
    def handle(batch, batch_id):
        add_batch(batch.withColumn("version", F.lit(batch_id)), table, batch_id, newest("create_seq"))

    return start_batches(paid_pattern_changes(events, timeout=timeout), handle, checkpoint)


def read_paid_pattern(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table, newest("create_seq")).where("pay_seq IS NOT NULL").select(
        "order_id", "create_seq", F.timestamp_seconds("create_ts").alias("create_ts"), "pay_seq", F.timestamp_seconds("pay_ts").alias("pay_ts"),
        "tx_id", (F.col("pay_ts") - F.col("create_ts")).alias("latency_s"))


# --- payments with receipts -----------------------------------------------------------

PAIRS = "tx_id string, order_id string, order_seq long, pay_ts long, receipt_seq long, receipt_ts long, pay_channel string"


def payments_with_receipts(rows: DataFrame, *, lower_s: int = -300, upper_s: int = 300) -> DataFrame:
    """Every payment with every receipt of its transaction whose time lies
    within [pay + lower_s, pay + upper_s], as soon as both have arrived.

    ``rows`` come from ``stateful.tagged_payments``. A transaction keeps its
    few payments and receipts for good, so neither side can come too late;
    rows delivered again pair no second time.
    """
    def pair(key, batches, state):
        transactions, out = defaultdict(dict), []
        for (tx, side, seq), row in entries(state, 3).items():
            transactions[tx][side, seq] = row
        for batch in batches:
            for tx, side, seq, ts, own in zip(*(batch[c].tolist() for c in ("tx_id", "side", "seq", "ts", "own")), strict=True):
                known = transactions[tx]
                if (side, seq) in known:
                    continue
                for (other_side, other_seq), (at, other) in known.items():
                    if other_side != side:
                        pay, receipt = ((seq, ts, own), (other_seq, at, other)) if side == "order" else ((other_seq, at, other), (seq, ts, own))
                        if lower_s <= receipt[1] - pay[1] <= upper_s:
                            out.append((tx, pay[2], *pay[:2], *receipt))
                known[side, seq] = ts, own
        remember(state, {(tx, *k): row for tx, known in transactions.items() for k, row in known.items()}, 3)
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PAIRS.split(", ")])

    own = F.when(F.col("side") == "order", F.col("order_id").cast("string")).otherwise(F.col("pay_channel"))
    rows = rows.select("tx_id", "side", "seq", F.unix_seconds("ts").alias("ts"), own.alias("own"))
    pairs = grouped(rows, "tx_id").applyInPandasWithState(
        pair, PAIRS, "tx_ids array<string>, sides array<string>, seqs array<long>, times array<long>, owns array<string>", "append", GroupStateTimeout.NoTimeout)
    return pairs.withColumns({"order_id": F.col("order_id").cast("long"), "pay_ts": F.timestamp_seconds("pay_ts"), "receipt_ts": F.timestamp_seconds("receipt_ts")})


# --- totals of every third reading -------------------------------------------------------

GROUPS = "sensor_id string, group_no long, first_seq long, last_seq long, level_sum long"


def count_windows(readings: DataFrame, *, size: int = 3) -> DataFrame:
    """A row for each ``size`` readings of a tank in seq order, as the last of them arrives.

    An unfinished group waits as its count, first seq and total, also across a
    restart. Nulls count as readings, but add nothing.
    """
    def count(key, batches, state):
        number, first, total, last = state.get if state.exists else (0, None, 0, -1)
        rows = pd.concat(list(batches)).sort_values("seq").drop_duplicates("seq")
        out = []
        for seq, level in rows.loc[rows["seq"] > last, ["seq", "level"]].itertuples(index=False):
            first = int(seq) if number % size == 0 else first
            number, last, total = number + 1, int(seq), total + (0 if pd.isna(level) else int(level))
            if number % size == 0:
                out.append((key[0], number // size, first, last, total))
                total = 0
        state.update((number, first, total, last))
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in GROUPS.split(", ")])

    return readings.select("sensor_id", "seq", "level").groupBy("sensor_id").applyInPandasWithState(
        count, GROUPS, "number long, first_seq long, total long, last_seq long", "append", GroupStateTimeout.NoTimeout)


# --- runs of rising levels --------------------------------------------------------------------

ALARMS = "sensor_id string, run_start_seq long, run_start_ts long, run_length long, readings_to_deadline long"


def _alarms(seqs: np.ndarray, times: np.ndarray, levels: np.ndarray, duration: int) -> set:
    """The alarming runs among readings in (time, seq) order."""
    starts = np.flatnonzero(np.concatenate([[True], levels[1:] <= levels[:-1]]))
    ends, begun = np.append(starts[1:], len(seqs)), times[starts]
    alarms = np.append(begun[1:] > begun[:-1] + duration, True)
    in_time = np.minimum(np.searchsorted(times, begun + duration, "right"), ends) - starts
    return set(zip(*(x[alarms].tolist() for x in (seqs[starts], begun, ends - starts, in_time)), strict=True))


def rising_alarm_changes(readings: DataFrame, *, duration: int = 5) -> DataFrame:
    """Alarms that a batch adds, changes or, with a null ``run_length``, withdraws.

    A late reading can split or join runs at any time, so a tank keeps all its
    readings. Runs are judged again from the last one that began before the
    earliest new reading.
    """
    def change(key, batches, state):
        kept = [np.array(x, np.int64) for x in state.get] if state.exists else [np.zeros(0, np.int64)] * 3
        new = pd.concat(list(batches)).drop_duplicates("seq")
        new = new[~new["seq"].isin(kept[0])]
        if new.empty:
            return
        both = [np.concatenate([x, new[c].to_numpy(np.int64)]) for x, c in zip(kept, ("seq", "ts", "level"), strict=True)]
        order = np.lexsort(both[:2])
        both = [x[order] for x in both]
        state.update(tuple(x.tolist() for x in both))
        # Nothing changes for the runs before this one, whose start stays.
        rises = np.concatenate([[True], kept[2][1:] <= kept[2][:-1]])[: len(kept[0])]
        earlier = np.flatnonzero(rises & (kept[1] < new["ts"].min()))
        cut = int(earlier[-1]) if len(earlier) else 0
        before = _alarms(*(x[cut:] for x in kept), duration) if len(kept[0]) else set()
        after = _alarms(*(x[cut:] for x in both), duration)
        gone = {x[0] for x in before} - {x[0] for x in after}
        rows = [(key[0], *x) for x in after - before] + [(key[0], seq, None, None, None) for seq in gone]
        if rows:
            names = [c.split()[0] for c in ALARMS.split(", ")]
            yield pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in names[2:]})

    rows = readings.where(F.col("level").isNotNull()).select("sensor_id", "seq", "ts", F.col("level").cast("long").alias("level"))
    return rows.groupBy("sensor_id").applyInPandasWithState(change, ALARMS, "seqs array<long>, times array<long>, levels array<long>", "append", GroupStateTimeout.NoTimeout)


def start_rising_alarms(readings: DataFrame, table: str, checkpoint: str, *, duration: int = 5) -> StreamingQuery:
    """Keep the alarms for all runs of rising levels in ``table``."""
    def handle(batch, batch_id):
        add_batch(batch.withColumn("version", F.lit(batch_id)), table, batch_id, newest("run_start_seq"))

    return start_batches(rising_alarm_changes(readings, duration=duration), handle, checkpoint)


def read_rising_alarms(spark: SparkSession, table: str, now: int | None = None, *, duration: int = 5) -> DataFrame:
    """The alarms raised by ``now`` (epoch seconds); without it, every deadline counts as passed."""
    alarms = read_merged(spark, table, newest("run_start_seq")).where("run_length IS NOT NULL")
    deadline = F.col("run_start_ts") + duration
    if now is not None:
        alarms = alarms.where(deadline < now)
    return alarms.select("sensor_id", "run_start_seq", F.timestamp_seconds("run_start_ts").alias("run_start_ts"), F.timestamp_seconds(deadline).alias("deadline"),
                         "run_length", "readings_to_deadline")
