import datetime as dt
import random

from leakledger.plans.monitoring import outage_runs


def _python_runs(rows):
    out = set()
    by_site = {}
    for r in rows:
        by_site.setdefault(r[0], []).append(r)
    for site, rs in by_site.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        i = 0
        while i < len(rs):
            if 500 <= rs[i][3] <= 599:
                j = i
                while j + 1 < len(rs) and 500 <= rs[j + 1][3] <= 599:
                    j += 1
                if j > i:
                    out.add((site, rs[i][1], rs[j][1], j - i + 1,
                             rs[j + 1][1] if j + 1 < len(rs) else None))
                i = j + 1
            else:
                i += 1
    return out


def test_runs_cross_bucket_edges(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for site in ("a", "b", "c"):
        t = t0
        for k in range(400):
            t += dt.timedelta(minutes=rng.choice([1, 7, 30, 95]))
            status = rng.choice([200, 200, 503, 503, 502, 404]) if site != "c" else 500
            rows.append((site, t, f"http://{site}/{k % 7}", status))
    df = spark.createDataFrame(rows, "sitename string, fetched_at timestamp_ntz, url string, status int")
    want = _python_runs(rows)
    for bucket in ("hour", "day"):
        got = {(r.sitename, r.start, r.finish, r.failures, r.recovered_at)
               for r in outage_runs(df, bucket).collect()}
        assert got == want
