"""Behaviours, families and lookups on made-up traces, against plain Python."""

from __future__ import annotations

import json
import random
import re
from itertools import combinations

import pytest

from pkgtrace.operators.addresses import find_addresses, socket_addresses
from pkgtrace.operators.behaviours import behaviours, trace_families, unkept_behaviour
from pkgtrace.operators.imitation import imitated_names
from pkgtrace.operators.reports import FEATURE_COLUMNS

KEYS = "k_ecosystem string, k_name string, k_version string"
LISTS = ", ".join(f"{c} array<string>" for c in FEATURE_COLUMNS)


def trace(name, label=1, **lists):
    return ("npm", name, "1", label, *[lists.get(c) for c in FEATURE_COLUMNS])


def dns(*hosts):
    return [json.dumps({"Queries": [{"Hostname": h} for h in hosts]})]


def test_only_whole_lists_of_texts_are_commands(spark):
    odd_items = ['{"Command":["sh","-c"]}', '{"Command":["sh","-c"],"x":1}', '{"Command":["-c","sh"]}', '{"Command":[]}',
                 '{"Command":["sh",1]}', '{"Command":["sh",null]}', '{"Command":"sh"}', '["sh"]', '"sh"', "sh", "", None]
    rows = [trace("p", import_Commands=odd_items, install_Commands=['{"Command":["sh","-c"]}']), trace("q")]
    assert behaviours(spark.createDataFrame(rows, f"{KEYS}, Label int, {LISTS}")).count() == 2


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_families_equal_comparing_all_pairs(spark, similarity):
    random.seed(7)
    sets = {}
    for family in range(12):
        base = [f"h{family}-{i}.test" for i in range(random.choice([1, 4, 5, 9, 10, 20]))]
        for member in range(8):
            kept = [h for h in base if random.random() < 0.93]
            sets[f"p{family}-{member}"] = set(kept + [f"own{family}-{member}-{i}.test" for i in range(random.choice([0, 0, 1, 2]))] + ["cdn.test"])
    for i in range(30):  # a campaign in which every package has a host of its own
        sets[f"c{i}"] = {f"common{j}.test" for j in range(12)} | {f"c{i}.test"}
    rows = [trace(name, i % 2, import_DNS=dns(*hosts, *hosts)) for i, (name, hosts) in enumerate(sets.items())] + [trace("none")]
    family = {name: {name} for name in sets}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9 and family[a] is not family[b]:
            family[a] |= family[b]
            for name in family[b]:
                family[name] = family[a]
    label = {name: i % 2 for i, name in enumerate(sets)}
    expected = {(name, f"npm|{min(all_)}|1", len(all_), sum(label[n] for n in all_)) for name, all_ in family.items()}
    dataset = spark.createDataFrame(rows, f"{KEYS}, Label int, {LISTS}")
    got = trace_families(dataset.union(dataset), similarity).collect()
    assert {(r.k_name, r.family, r.keys, r.malicious) for r in got} == expected and len(got) == len(expected)


def test_families_of_nothing(spark):
    assert trace_families(spark.createDataFrame([], f"{KEYS}, Label int, {LISTS}")).count() == 0


def test_kept_and_lost_behaviours_add_up(spark, odd):
    reports, attempts = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("run_reports", "run_attempts"))
    got = unkept_behaviour(reports, attempts).collect()
    files = {r.report_id: r for r in reports.collect()}

    def shown(report):
        found = set()
        for phase in ("import", "install"):
            lists = (report.analysis or {}).get(phase)
            for feature in ("DNS", "Sockets", "Commands"):
                for text in (lists and lists[feature]) or []:
                    try:
                        item = json.loads(text)
                    except (TypeError, ValueError):
                        continue
                    if isinstance(item, dict):
                        hosts = [q.get("Hostname") for q in item.get("Queries") or []] if feature == "DNS" else \
                            (item.get("Hostnames") or []) if feature == "Sockets" else []
                        found |= {h.strip().lower() for h in hosts if h and h.strip()}
                        words = item.get("Command")
                        if feature == "Commands" and isinstance(words, list) and words and all(isinstance(w, str) for w in words):
                            found.add(tuple(words))
        return found
    assert got
    for row in got:
        assert row.candidates > 1 and row.kept == len(shown(files[row.report_id]))


def test_addresses_stand_alone(spark):
    sockets = ["192.0.2.1", " 192.0.2.1 ", "FE80::1", "::", "fe80::2%ETH0", "*", "no.test/a\\Eb", "", 7]
    new = spark.createDataFrame([trace("n", import_Sockets=[json.dumps({"Address": a}) for a in sockets] + ["192.0.2.9", '["x"]'])],
                                f"{KEYS}, Label int, {LISTS}")
    known = socket_addresses(new)
    addresses = {r.address for r in known.collect()}
    assert addresses == {"192.0.2.1", "fe80::1", "::", "fe80::2%eth0", "*", "no.test/a\\eb"}
    texts = ['{"Address":"192.0.2.1"}', "192.0.2.10", "1192.0.2.1", "192.0.2.1.", "x192.0.2.1", "192.0.2.1:80 and 192.0.2.1", "-192.0.2.1-",
             "fe80::1", "fe80::1:2", "[FE80::1]", "at :: here", "fe80::2%eth0", "fe80::2%eth01", "1:fe80::2%eth0", "a * b", "a*", "*",
             "see no.test/a\\Eb", "no.test/a", "http:no.test/A\\eB!", "", None]
    rows = [("old", i, "npm", "p", "1", *[texts if c in ("import_Files", "install_DNS") else None for c in FEATURE_COLUMNS]) for i in (1, 1, 2)]
    got = find_addresses(known, spark.createDataFrame(rows, f"source string, trace_id long, {KEYS}, {LISTS}")).collect()

    def holds(text, address):
        beside = "[a-z0-9.:]" if ":" in address else "[a-z0-9.]"
        return re.search(f"(?<!{beside}){re.escape(address)}(?!{beside})", (text or "").lower()) is not None
    expected = {a: 4 * sum(holds(t, a) for t in texts) for a in addresses}
    assert {r.address: r["items"] for r in got} == {a: n for a, n in expected.items() if n}
    assert all(expected.values())


def test_names_one_slip_apart(spark):
    random.seed(3)
    words = {"".join(random.choices("abß😀", k=random.randint(0, 4))) for _ in range(150)}
    bad = set(random.sample(sorted(words), 30)) | {""}

    def slips(a):
        cuts = range(len(a) + 1)
        letters = "abß😀"
        return ({a[:i] + a[i + 1:] for i in cuts[:-1]} | {a[:i] + c + a[i:] for i in cuts for c in letters}
                | {a[:i] + c + a[i + 1:] for i in cuts[:-1] for c in letters}
                | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}) - {a}
    expected = {(a, b, 2) for a in bad if a for b in (words - bad - {""}) & slips(a)}
    malicious = spark.createDataFrame([("npm", a, i) for a in bad for i in "xyx"], "k_ecosystem string, k_name string, advisory_id string")
    names = spark.createDataFrame([(e, w) for w in words for e in ("npm", "npm", "pypi")], "k_ecosystem string, k_name string")
    got = imitated_names(malicious, names).collect()
    assert {(r.k_name, r.imitated, r.advisories) for r in got} == expected and len(got) == len(expected)
