"""Id collisions and the ledger upsert against brute-force Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from spendlens.plans import statement_jobs as S

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _incoming(duck):
    rows = duck.execute("""
        SELECT DISTINCT ON (user_id, filename, line_no) user_id, filename, line_no, arrived_at,
               transaction_id, merchant, amount, category
        FROM statement_rows ORDER BY user_id, filename, line_no""").fetchall()
    first = {}
    for u, f, n, at, tid, merch, amt, cat in rows:
        t = (tid or "").strip()
        if not t or not (merch or "").strip() or not DECIMAL.fullmatch((amt or "").strip()):
            continue
        key = (u, f, t)
        if key not in first or n < first[key][2]:
            first[key] = (u, f, n, at, t, merch, amt, cat)
    return list(first.values())


def _ledger_owner(duck):
    return dict(duck.execute("SELECT transaction_id, user_id FROM ledger_rows").fetchall())


def test_resolve_id_collisions_matches_rule(spark, sf001, duck001):
    inc = _incoming(duck001)
    ledger = _ledger_owner(duck001)
    first_at = {}
    for u, f, n, at, t, *_ in inc:
        first_at[(t, u)] = min(first_at.get((t, u), at), at)
    inc_owner = {}
    for (t, u), at in first_at.items():
        if t not in inc_owner or (at, u) < inc_owner[t]:
            inc_owner[t] = (at, u)

    def owner(t):
        return ledger.get(t) or (inc_owner[t][1] if t in inc_owner else None)

    reach = {}
    for (t, u), at in first_at.items():
        if owner(t) != u:
            r = f"{t}_{u[:8]}"
            if r not in reach or (at, u) < reach[r]:
                reach[r] = (at, u)
    want = set()
    for u, f, n, at, t, *_ in inc:
        if owner(t) == u:
            want.add((u, f, n, t, t, "kept"))
            continue
        r = f"{t}_{u[:8]}"
        held = owner(r)
        taken = (held is not None and held != u) or reach[r][1] != u
        want.add((u, f, n, t, None if taken else r, "skipped" if taken else "renamed"))
    got = {tuple(r) for r in S.resolve_id_collisions(spark, sf001).collect()}
    assert got == want
    assert {w[5] for w in want} >= {"kept", "renamed"}


def test_upsert_matches_rule(spark, sf001, duck001):
    inc = _incoming(duck001)
    ledger_rows = duck001.execute(
        "SELECT user_id, transaction_id, amount, merchant, category, created_at FROM ledger_rows").fetchall()
    owner = {t: u for u, t, *_ in ledger_rows}
    carriers = {}
    for u, f, n, at, t, *_ in inc:
        carriers.setdefault(t, set()).add(u)
    best = {}
    for u, f, n, at, t, merch, amt, cat in inc:
        if (t in owner and owner[t] != u) or (t not in owner and len(carriers[t]) > 1):
            continue
        k = (u, t)
        rank = (at, f, -n)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, merch, amt, cat)
    want = {}
    for u, t, amt, merch, cat, created in ledger_rows:
        want[(u, t)] = (amt, merch, cat, "kept", created)
    as_of = dt.datetime(2025, 7, 31)
    for (u, t), (_, merch, amt, cat) in best.items():
        money = Decimal(amt.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        c = (cat or "").strip() or "Other"
        if (u, t) in want:
            want[(u, t)] = (money, merch.strip(), c, "updated", want[(u, t)][4])
        else:
            want[(u, t)] = (money, merch.strip(), c, "inserted", as_of)
    got = {(r.user_id, r.transaction_id): (r.amount, r.merchant, r.category, r.origin, r.created_at)
           for r in S.upsert_transactions(spark, sf001).collect()}
    assert got == want


def test_collisions_need_no_shuffle_to_drop_copies(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    row = ("u1", "a.csv", 1, at, "T1", "5", "Shop")
    lines = [row, row, ("u1", "a.csv", 2, at, "T1", "6", "Shop"), ("u2", "b.csv", 1, at + dt.timedelta(1), "T1", "7", "Shop")]
    spark.createDataFrame(lines, "user_id string, filename string, line_no long, arrived_at timestamp, "
                          "transaction_id string, amount string, merchant string").write.parquet(
        f"{tmp_path}/statement_rows.parquet")
    spark.createDataFrame([], "transaction_id string, user_id string").write.parquet(f"{tmp_path}/ledger_rows.parquet")
    found = S.resolve_id_collisions(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("u1", "a.csv", 1, "T1", "T1", "kept"), ("u2", "b.csv", 1, "T1", "T1_u2", "renamed")]
    assert "REPARTITION_BY_COL" not in found._jdf.queryExecution().toString()
