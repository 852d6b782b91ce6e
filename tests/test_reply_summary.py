"""Reply summaries gather only what the capped text needs and still equal a plain full computation."""

from __future__ import annotations

import datetime as dt
import random

from deskflow.operators import text as TX

T0 = dt.datetime(2025, 10, 1, 9, 0, 0)


def plain_summary(rows, cap):
    """Per ticket over distinct messages: count, any human, and all human texts joined then cut."""
    by_ticket = {}
    for mid, tid, ts, kind, text in {r[0]: r for r in rows}.values():
        by_ticket.setdefault(tid, []).append((ts, mid, kind, text))
    out = {}
    for tid, msgs in by_ticket.items():
        msgs.sort()
        human = [t for _, _, k, t in msgs if k == "human"]
        out[tid] = (len(msgs), bool(human), "\n".join(human)[:cap] if human else None)
    return out


def test_capped_gathering_equals_the_full_join(spark):
    rng = random.Random(3)
    rows = []
    mid = 0
    # Made-up tickets: long pasted logs, empty replies, redelivered copies, and
    # replies whose start falls exactly on the cap.
    for tid in range(30):
        for i in range(rng.randrange(1, 25)):
            mid += 1
            kind = rng.choice(["human", "human", "customer", "automated"])
            text = "x" * rng.choice([0, 1, 5, 30, 200, 900])
            row = (mid, f"t{tid}", T0 + dt.timedelta(minutes=i), kind, text)
            rows.append(row)
            if rng.random() < 0.2:
                rows.append(row)
    mid += 1
    rows += [(mid, "edge", T0, "human", "a" * 9), (mid + 1, "edge", T0 + dt.timedelta(minutes=1), "human", "b" * 5)]
    df = spark.createDataFrame(rows, "message_id long, ticket_id string, ts timestamp, kind string, text string")
    for cap in (10, 50, 2000):
        got = {r["ticket_id"]: (r["n_messages"], r["human_replied"], r["human_text"])
               for r in TX.reply_summary(df, cap).collect()}
        assert got == plain_summary(rows, cap)
