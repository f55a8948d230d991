"""Accounts that money reaches, against following every single transfer."""

import random
from datetime import datetime, timedelta

from precinct.operators.trails import follow_transfers

SCHEMA = "sender string, receiver string, event_time timestamp_ntz, origin boolean"


def plain_trail(transfers):
    """Every (account, time) that a chain reaches, step by step, from (sender, receiver, time, origin) rows."""
    ended = {i: 1 for i, t in enumerate(transfers) if t[3]}
    latest, length = set(ended), 1
    while latest:
        length += 1
        at = [(transfers[i][1], transfers[i][2]) for i in latest]
        since = {a: min(t for b, t in at if b == a) for a in {a for a, _ in at}}
        latest = {i for i, t in enumerate(transfers) if i not in ended and t[0] in since and t[2] >= since[t[0]]}
        ended |= dict.fromkeys(latest, length)
    out = {}
    for i, steps in ended.items():
        _, account, time, _ = transfers[i]
        soon, few, n = out.get(account, (time, steps, 0))
        out[account] = (min(soon, time), min(few, steps), n + 1)
    return out


def trail(spark, rows):
    found = follow_transfers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.account for r in found}) == len(found)
    return {r.account: (r.first_reached, r.fewest_transfers, r.transfers_in) for r in found}


def minute(n):
    return datetime(2022, 8, 1) + timedelta(minutes=n)


def test_order_of_time_and_longer_but_sooner_chains(spark):
    # Made-up transfers: d is reached soon over b and c, and late straight from a; x pays before it is paid.
    rows = [("o", "a", minute(0), True), ("a", "b", minute(1), False), ("b", "c", minute(1), False), ("c", "d", minute(2), False),
            ("a", "d", minute(9), False), ("d", "e", minute(3), False), ("a", "x", minute(5), False), ("x", "y", minute(4), False),
            ("d", "e", minute(3), False), ("e", "e", minute(3), False)]
    got = trail(spark, rows + [(None, "z", minute(1), True), ("o", "z", None, True), ("a", None, minute(1), None)])
    assert got == plain_trail(rows)
    assert got["d"] == (minute(2), 2, 2) and "y" not in got and got["e"][0] == minute(3)


def test_many_transfers(spark):
    rng = random.Random(11)
    # Made-up transfers among 60 accounts, a fifth of them sent by one.
    rows = [("a0" if rng.random() < 0.2 else f"a{rng.randrange(60)}", f"a{rng.randrange(60)}", minute(rng.randrange(300)), rng.random() < 0.01)
            for _ in range(1200)]
    got = trail(spark, rows)
    assert got == plain_trail(rows) and len(got) > 30
    assert trail(spark, [r[:3] + (False,) for r in rows]) == {}
