"""Repair of the warehouse against a row-by-row version."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from claimlake.operators import warehouse as W
from claimlake.plans import repair, star
from claimlake.plans import from_tables as T
from claimlake.session import fresh_dir
from tests.test_warehouse import AS_OF


def sound(row):
    text = {k: v for k, v in row.items() if k in W.MAX_LENGTHS}
    fits = all(v is not None for v in row.values()) and all(len(v) <= W.MAX_LENGTHS[k] for k, v in text.items())
    if fits and "country_code" in row:
        return len(row["country_code"]) == 2
    return fits and not ("claim_amount" in row and not 0 <= row["paid_amount"] <= row["claim_amount"])


def real_day(key):
    try:
        return dt.datetime.strptime(f"{key:08d}", "%Y%m%d").date()
    except ValueError:
        return None


def expected(tables):
    rows = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    to = {}
    for name, natural in repair.NATURAL_IDS.items():
        key = W.UNIQUE_COLUMNS[name][0]
        keys = defaultdict(list)
        for row in filter(sound, rows[name]):
            keys[row[natural]].append(row[key])
        if name == "dim_date":
            for row in rows["fact_claim"]:
                for named in (row["accident_date_key"], row["event_date_key"]):
                    if named and real_day(named) and real_day(named) not in keys:
                        keys[real_day(named)] = [named]
        to[name] = {k: min(same) for same in keys.values() for k in same}
    out, left = {}, defaultdict(list)
    for row in rows["fact_claim"]:
        if not sound(row):
            out[row["claim_key"]] = (row["claim_id"], "constraint", None, None, None)
        elif any(row[c] not in to[d] for c, d, _ in W.FOREIGN_KEYS):
            out[row["claim_key"]] = (row["claim_id"], "orphan", None, None, None)
        else:
            left[row["claim_id"]].append(row)
    for same in left.values():
        first, *later = sorted(same, key=lambda r: (r["loaded_at"], r["claim_key"]))
        keys = [to[d][first[c]] for c, d, _ in W.FOREIGN_KEYS[:3]]
        out[first["claim_key"]] = (first["claim_id"], "kept", *keys)
        out |= {r["claim_key"]: (r["claim_id"], "duplicate", None, None, None) for r in later}
    return out


def check(spark, tables):
    root = fresh_dir(spark, "repair-test")
    result = repair.repair_warehouse(spark, tables, root).collect()
    want = expected(tables)
    assert len(result) == len(want) and {r[0]: tuple(r)[1:] for r in result} == want
    assert spark.read.parquet(f"{root}/violations").count() == 0
    repaired = star.read_warehouse(spark, root)
    again = fresh_dir(spark, "repair-test")
    assert {r.outcome for r in repair.repair_warehouse(spark, repaired, again).collect()} <= {"kept"}
    for name, table in star.read_warehouse(spark, again).items():
        assert Counter(map(tuple, table.collect())) == Counter(map(tuple, repaired[name].collect())), name
    return Counter(r.outcome for r in result)


def test_given_warehouse(spark, sf001):
    outcomes = check(spark, T._dw(spark, sf001))
    assert min(outcomes[o] for o in ("constraint", "orphan", "duplicate", "kept")) > 0


def test_made_up_warehouse(spark):
    make = lambda name, rows: spark.createDataFrame(rows, star.DDL[name])
    day = lambda key: (key, real_day(key), 2026, 1, 1, "January", key % 100)
    later = AS_OF + dt.timedelta(days=1)

    def claim(key, claim_id="c", policy=1, vehicle=1, accident=20260101, event=20260102, place=1, loaded=AS_OF, paid=0):
        return (key, claim_id, policy, vehicle, accident, event, place, AS_OF, "FIRE", "OPEN", Decimal(5), Decimal(paid), "MOBILE", loaded)

    tables = {
        "dim_date": make("dim_date", [day(20260101), (20260102, real_day(20260102), 2026, 1, 1, None, 2)]),
        "dim_policy": make("dim_policy", [(1, "p1", AS_OF), (2, "p2", AS_OF), (3, "p1", AS_OF), (4, None, AS_OF), (5, "p" * 65, AS_OF)]),
        "dim_vehicle": make("dim_vehicle", [(7, "v1", AS_OF), (1, "v1", AS_OF), (7, "v1", AS_OF)]),
        "dim_location": make("dim_location", [(1, "Velora", "TR"), (2, "velora", "TR"), (3, "Ardenza", "TRK")]),
        "fact_claim": make(
            "fact_claim",
            [
                claim(1, loaded=later), claim(2), claim(3), claim(4, "d", policy=3, vehicle=7, place=2), claim(5, "e", policy=5),
                claim(6, "f", event=20260230), claim(7, "g", paid=6), claim(8, None), claim(9, "h", place=3),
                claim(10, "i", accident=20240229), claim(11, "d", policy=4, loaded=AS_OF - dt.timedelta(days=9)), claim(12, "k", policy=None),
            ],
        ),
    }
    assert check(spark, tables) == {"kept": 3, "duplicate": 2, "constraint": 3, "orphan": 4}


def test_empty_warehouse(spark):
    assert not check(spark, {name: spark.createDataFrame([], star.DDL[name]) for name in star.TABLES})
