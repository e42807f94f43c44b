"""Fuzzy matches equal a brute-force comparison of every pair on small made-up leads."""

import datetime as dt
import itertools

from eventide.operators import identity as I
from eventide.schemas import LEADS_RAW


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_equals_brute_force(spark):
    # Made-up people for the test: swapped letters, accents, other formats.
    people = [
        (1, "Anna Berg", "anna.berg@mail.example", "+1 555 000 1111", "Acme"),
        (2, "Anna Breg", "anna.berg@other.example", None, "acme "),
        (3, "Ana Berg", None, "555-000-1111", None),
        (4, "Anna Berg", "x@y.example", None, "Globex"),
        (5, "Zoë Ölund", "zoe@mail.example", "555 999 2222", "Initech"),
        (6, "Zoe Olund", "zoe@mail.example", "555 999 2222", "Initech"),
        (7, None, "anna.berg@mail.example", None, "Acme"),
        (8, "Björn Berg", "bjorn@mail.example", "555 000 1111", "Acme"),
        (9, "Mia Sand", "mia@mail.example", "555 333 4444", "Hooli"),
        (9, "Mia Sand", "mia@mail.example", None, "Hooli"),
        (10, "Mia Strand", "mia@new.example", "555 333 4444", "Hooli"),
    ]
    ts = dt.datetime(2025, 10, 1)
    rows = [(f"s{k}", ts, i, n, e, ph, c, None, None, ts, "s3://x", "v1", "{}") for k, (i, n, e, ph, c) in enumerate(people)]
    leads = spark.createDataFrame(rows, LEADS_RAW)
    rows = I.fuzzy_matches(leads).collect()
    got = {(r["lead_a"], r["lead_b"]): r["score"] for r in rows}
    assert len(got) == len(rows)

    def norm(p):
        i, n, e, ph, c = p
        digits = "".join(ch for ch in (ph or "") if ch.isdigit())
        return dict(name=(n or "").strip().lower() or None, company=(c or "").strip().lower() or None,
                    email_local=(e or "").strip().lower().split("@")[0] or None,
                    phone_tail=digits[-7:] if len(digits) >= 7 else None)

    want = {}
    for p, q in itertools.combinations(people, 2):
        if p[0] == q[0]:
            continue
        a, b = norm(p), norm(q)
        agree = {k: a[k] is not None and a[k] == b[k] for k in ("company", "email_local", "phone_tail")}
        x, y = a["name"] or "", b["name"] or ""
        agree["name"] = bool(x and y) and (_lev(x, y) <= 1 or len(x) == len(y) and any(
            x[:k] + x[k + 1] + x[k] + x[k + 2:] == y for k in range(len(x) - 1)))
        score = sum(I.FUZZY_WEIGHTS[k] for k, v in agree.items() if v)
        if score >= I.FUZZY_THRESHOLD:
            want[(p[0], q[0])] = max(score, want.get((p[0], q[0]), 0))
    assert got == want
