"""Checks across delivered files against plain loops over the parsed files."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import re

import numpy as np
import pytest

from tessera.operators import deliveries as dl
from tessera.plans import ingest as jobs
from tessera.sources.csv import parse_csv_objects

OUTCOMES = "arrival_id long, env string, feed string, table_name string, outcome string, archive_path string, archive_datetime string"


def made_up(spark, files, arrivals):
    """Parsed files and outcomes invented for a test."""
    parsed = parse_csv_objects(spark.createDataFrame([(k, bytearray(v, "utf-8")) for k, v in files.items()], "archive_path string, content binary"))
    return spark.createDataFrame(arrivals, OUTCOMES), parsed


def loaded(outcomes, parsed):
    """Arrivals in order, and each file's rows as dictionaries."""
    rows = collections.defaultdict(list)
    for r in parsed.where("row_no > 0").orderBy("archive_path", "row_no").collect():
        rows[r.archive_path].append(dict(zip(r.header, r.record)))
    return sorted(outcomes.collect(), key=lambda r: (r.archive_datetime, r.arrival_id)), rows


def plain_codes(arrivals, rows):
    live, last, found = {}, {}, set()
    for a in arrivals:
        if a.feed in ("lead times", "rebate rates") and a.outcome != "rejected":
            counts = collections.Counter(r.get("product_code") for r in rows[a.archive_path])
            counts.pop(None, None)
            found |= {(a.arrival_id, a.env, a.feed, c, n, last.get((a.env, c))) for c, n in counts.items() if c not in live.get(a.env, ())}
        if a.outcome == "published" and a.table_name == "product_class":
            live[a.env] = {r.get("product_code") for r in rows[a.archive_path]} - {None}
            last.update({(a.env, c): a.arrival_id for c in live[a.env]})
    return found


def real_date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
    except ValueError:
        return None


def plain_overlaps(arrivals, rows):
    contracts, found = {}, set()
    for a in arrivals:
        if a.feed == "contract extract" and a.outcome in ("staged", "published"):
            contracts.update({(a.env, r["contract_no"]): r for r in rows[a.archive_path] if r.get("contract_no") is not None})
    sound = collections.defaultdict(list)
    for (env, number), r in contracts.items():
        start, end = real_date(r.get("start_date")), real_date(r.get("end_date"))
        if r.get("customer_name") is not None and start and end and start <= end:
            sound[env, r["customer_name"]].append((start, number, end))
    for (env, name), own in sound.items():
        for start, number, end in own:
            before = [(-e.toordinal(), n, e) for s, n, e in own if (s, n) < (start, number) and e >= start]
            if before:
                found.add((env, name, number, start, end, *min(before)[1:]))
    return found


def plain_hierarchy(arrivals, rows):
    found = set()
    for a in arrivals:
        if a.feed != "org hierarchy" or a.outcome == "rejected":
            continue
        levels, up, links = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
        for r in rows[a.archive_path]:
            node, parent, level = r.get("node_id"), r.get("parent_id"), r.get("node_level")
            level = {int(level)} if re.fullmatch(r"[+-]?[0-9]+", level or "") else set()
            if node is not None:
                levels[node] |= level
                if parent is not None:
                    up[node].add(parent)
                    links[node, parent] |= level
        for (node, parent), own in links.items():
            kinds = {"missing parent"} if parent not in levels else set() if any(n - 1 in levels[parent] for n in own) else {"wrong level"}
            reached, new = {parent}, [parent]
            while new:
                new = [p for n in new for p in up.get(n, ()) if p not in reached and not reached.add(p)]
            found |= {(a.arrival_id, k, node, parent) for k in kinds | ({"cycle"} if node in reached else set())}
    return found


def plain_providers(arrivals, rows):
    stamp = lambda a: dt.datetime.strptime(a.archive_datetime.rstrip("_"), "%Y%m%d_%H%M%S")
    standing, found = collections.defaultdict(dict), set()
    for a in arrivals:
        if a.outcome != "published" or a.table_name != "provider":
            continue
        now = {}
        for r in rows[a.archive_path]:
            if r.get("provider_id") is not None:
                now.setdefault(r["provider_id"], tuple(r.get(c) for c in ("provider_name", "city", "state", "active_flag")))
        live = standing[a.env]
        for key in [k for k, (data, _) in live.items() if now.get(k) != data]:
            data, start = live.pop(key)
            found.add((a.env, key, *data, start.arrival_id, a.arrival_id, stamp(start), stamp(a)))
        for key in now.keys() - live.keys():
            live[key] = (now[key], a)
    return found | {(env, key, *data, a.arrival_id, None, stamp(a), None) for env, live in standing.items() for key, (data, a) in live.items()}


CHECKS = [(dl.product_code_check, plain_codes), (dl.contract_overlaps, plain_overlaps), (dl.org_hierarchy_check, plain_hierarchy), (dl.provider_history, plain_providers)]


def agree(check, plain, outcomes, parsed, arrivals, rows):
    got = [tuple(r) for r in check(outcomes, parsed).collect()]
    assert len(set(got)) == len(got) and set(got) == plain(arrivals, rows)
    return got


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_checks_equal_plain_loops(spark, data_root, folder):
    outcomes, parsed = jobs._delivered(spark, os.path.join(data_root, folder))
    arrivals, rows = loaded(outcomes, parsed)
    found = {check.__name__: len(agree(check, plain, outcomes, parsed, arrivals, rows)) for check, plain in CHECKS}
    assert folder == "odd" or all(found.values()), found


def test_random_small_deliveries(spark):
    """Few distinct ids and dates, so that ties, repeats, returns and cycles are common."""
    draw = random.Random(5)
    cell = lambda *values: draw.choice(["", *values])
    day = lambda: draw.choice([f"2026-01-0{draw.randint(1, 9)}", f"2026-01-1{draw.randint(0, 9)}"] * 5 + ["2026-02-30", "x"])
    kinds = {
        "lead times": ("lead_time", "product_code", lambda: cell("a", "b", "B", " b", "c")),
        "product classes": ("product_class", "product_code", lambda: cell("a", "b", "c", "B")),
        "contract extract": ("contract_check", "contract_no,customer_name,start_date,end_date", lambda: ",".join([cell("1", "01", "é", "z", "~", "😀", *map(str, range(90, 130))), cell("Ann", "ann"), day(), day()])),
        "org hierarchy": ("org_node", "node_id,parent_id,node_level", lambda: ",".join([cell(*"123456789"), cell(*"123456789"), cell("1", "2", "3", "?")])),
        "provider list": ("provider", "provider_id,provider_name,city,state,active_flag", lambda: ",".join([cell("1", "2", "3"), cell("A"), "c", "s", "Y"])),
    }
    files, arrivals = {"none": "", "other": "x,y\n1,2\n"}, []
    for i in range(150):
        feed = draw.choice(list(kinds))
        table, header, row = kinds[feed]
        files[f"f{i}"] = "\n".join([header, *(row() for _ in range(draw.randint(0, 9)))]) + "\n"
        path = draw.choice([f"f{i}"] * 8 + ["none", "other"])
        arrivals.append((i, draw.choice(["dev", "qa"]), feed, table, draw.choice(["published"] * 4 + ["staged", "failed", "rejected"]), path, f"2026010{draw.randint(1, 9)}_0000{draw.randint(10, 12)}_"))
    outcomes, parsed = made_up(spark, files, arrivals)
    ordered, rows = loaded(outcomes, parsed)
    for check, plain in CHECKS:
        assert agree(check, plain, outcomes, parsed, ordered, rows)


def test_nothing_delivered(spark):
    outcomes, parsed = made_up(spark, {"f": "a\n"}, [])
    assert all(check(outcomes, parsed).count() == 0 for check, _ in CHECKS)


def test_long_chains_and_rings():
    size = 200_000
    node = np.arange(size)
    assert not dl.on_cycle(node, node + 1).any()
    assert dl.on_cycle(node, (node + 1) % size).all()
    assert dl.on_cycle(np.array([0, 1, 2, 3, 4]), np.array([1, 0, 0, 3, 2])).tolist() == [True, True, False, True, False]
