"""A plain-Python statement of the map jobs, row by row, used to check the Spark jobs.

Small inputs only: it parses each row with xml.etree and keeps everything in dicts.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from datetime import datetime, timezone

LANG = {
    "name:en": "name:english", "name:hi": "name:hindi", "name:de": "name:German", "name:ja": "name:japanese",
    "name:ko": "name:korean", "name:ru": "name:Russian", "name:kn": "name:kannada",
}


def parse(xml: str):
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def to_int(s):
    if s is None:
        return None
    try:
        return int(s.strip())
    except ValueError:
        return None


def to_float(s):
    if s is None:
        return None
    try:
        return float(s.strip())
    except ValueError:
        return None


def to_ts(s):
    if s is None:
        return None
    s = s.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            return datetime.strptime(s, "%Y-%m-%d")
        d = datetime.fromisoformat(s.replace("Z", "+00:00"))
        if d.tzinfo is not None:
            d = d.astimezone(timezone.utc).replace(tzinfo=None)
        return d
    except ValueError:
        return None


def current(rows, kinds=("node", "way", "relation")):
    """(kind, id) -> (element, extract, line_no, versions)."""
    best = {}
    versions = defaultdict(set)
    for extract, line_no, xml in rows:
        el = parse(xml)
        if el is None or el.tag not in kinds:
            continue
        key = (el.tag, to_int(el.get("id")))
        v = to_int(el.get("version"))
        if v is not None:
            versions[key].add(v)
        order = (v is not None, v if v is not None else 0, extract, line_no)
        if key not in best or order > best[key][0]:
            best[key] = (order, el, extract, line_no)
    return {k: (b[1], b[2], b[3], versions[k]) for k, b in best.items()}


def nodes(cur):
    out = []
    for (kind, i), (el, *_r) in cur.items():
        if kind == "node":
            out.append((i, to_float(el.get("lat")), to_float(el.get("lon")), el.get("user"), to_int(el.get("uid")),
                        to_int(el.get("version")), to_int(el.get("changeset")), to_ts(el.get("timestamp"))))
    return out


def ways(cur):
    return [
        (i, el.get("user"), to_int(el.get("uid")), to_int(el.get("version")), to_int(el.get("changeset")), to_ts(el.get("timestamp")))
        for (kind, i), (el, *_r) in cur.items() if kind == "way"
    ]


def clean_tags(el, rename):
    out = []
    for t in el.findall("tag"):
        k, v = t.get("k"), t.get("v")
        if k == "addr:postcode" and v is not None and v.startswith("2"):
            continue
        if k == "addr:postcode" and v == "10089":
            v = "110089"
        if rename and k in LANG:
            k = LANG[k]
        if k is not None and ":" in k:
            typ, key = k.split(":", 1)
        else:
            typ, key = "regular", k
        out.append((key, v, typ))
    return out


def tag_rows(cur, kind, rename):
    return [(i, *t) for (k, i), (el, *_r) in cur.items() if k == kind for t in clean_tags(el, rename)]


def way_nodes(cur):
    return [
        (i, to_int(nd.get("ref")), pos)
        for (k, i), (el, *_r) in cur.items() if k == "way" for pos, nd in enumerate(el.findall("nd"))
    ]


def count_elements(rows):
    c = Counter()
    for _e, _l, xml in rows:
        el = parse(xml)
        if el is None:
            continue
        for x in el.iter():
            c[x.tag] += 1
    return list(c.items())


def key_class(k):
    if re.fullmatch(r"[a-z_]*", k):
        return "lower"
    if re.fullmatch(r"[a-z_]*:[a-z_]*", k):
        return "lower_colon"
    if re.search(r"[=+/&<>;'\"?%#$@,. \t\r\n]", k):
        return "problemchars"
    return "other"


def classify(cur):
    c = Counter({k: 0 for k in ("lower", "lower_colon", "problemchars", "other")})
    for (_k, _i), (el, *_r) in cur.items():
        for t in el.findall("tag"):
            c[key_class(t.get("k"))] += 1
    return list(c.items())


def contributions(cur):
    return [to_int(el.get("uid")) for (k, _i), (el, *_r) in cur.items() if k in ("node", "way") and to_int(el.get("uid")) is not None]


def top(counter, k, key_desc=False):
    items = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(r + 1, key, n) for r, (key, n) in enumerate(items)]


def co_tag(cur, marker, key):
    c = Counter()
    for (k, _i), (el, *_r) in cur.items():
        if k != "node":
            continue
        tags = clean_tags(el, True)
        if any(v == marker for _key, v, _t in tags):
            for tk, v, _t in tags:
                if tk == key:
                    c[v] += 1
    return c


def quality_report(rows):
    per = defaultdict(lambda: dict(n_rows=0, lines=set()))
    for e, l, _x in rows:
        per[e]["n_rows"] += 1
        per[e]["lines"].add(l)
    distinct = {}
    for e, l, x in rows:
        distinct.setdefault((e, l), x)
    vmax = {}
    parsed = {}
    for (e, l), x in distinct.items():
        el = parse(x)
        parsed[(e, l)] = el
        if el is not None:
            key = (el.tag, to_int(el.get("id")))
            v = to_int(el.get("version"))
            if v is not None:
                vmax[key] = max(vmax.get(key, v), v)
    dec = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    out = {e: [0, 0, 0, 0] for e in per}
    for (e, l), el in parsed.items():
        if el is None:
            out[e][0] += 1
            continue
        if el.get("uid") is None:
            out[e][1] += 1
        if el.tag == "node":
            la, lo = el.get("lat"), el.get("lon")
            if la is None or lo is None or not dec.fullmatch(la) or not dec.fullmatch(lo):
                out[e][2] += 1
        key = (el.tag, to_int(el.get("id")))
        v = to_int(el.get("version"))
        if key in vmax and (v is None or v < vmax[key]):
            out[e][3] += 1
    return [(e, p["n_rows"], p["n_rows"] - len(p["lines"]), *out[e]) for e, p in per.items()]


def raw_tag_rows(cur, kinds):
    return [(k, i, t.get("k"), t.get("v")) for (k, i), (el, *_r) in cur.items() if k in kinds for t in el.findall("tag")]


def postcodes(cur):
    n, els = Counter(), defaultdict(set)
    for k, i, key, v in raw_tag_rows(cur, ("node", "way")):
        if key == "addr:postcode":
            n[v] += 1
            els[v].add((k, i))
    return [(v, n[v], len(els[v])) for v in n]


def name_pairs(cur):
    out = []
    for (k, i), (el, *_r) in cur.items():
        if k != "node":
            continue
        tags = el.findall("tag")
        for a in (t for t in tags if t.get("k") == "name"):
            for b in (t for t in tags if t.get("k") == "name:en"):
                out.append((i, a.get("v"), b.get("v"), a.get("v") == b.get("v")))
    return out


def foreign_names(cur):
    c = Counter((k, key) for k, _i, key, _v in raw_tag_rows(cur, ("node", "way")) if key.startswith("name:") and key != "name:en")
    return [(k, key, n) for (k, key), n in c.items()]


def alias_dedupe(cur):
    out = []
    for (k, i), (el, *_r) in cur.items():
        if k != "node":
            continue
        tags = [(t.get("k"), t.get("v")) for t in el.findall("tag")]
        en = {v for key, v in tags if key == "name:en"}
        out += [(i, key, v) for key, v in tags if not (key == "name" and v in en)]
    return out


def street_types(cur):
    c = Counter()
    for _i, key, v, typ in tag_rows(cur, "node", True):
        if typ == "addr" and key == "street" and v is not None:
            m = re.search(r"(\S+)\s*$", v)
            if m:
                c[m.group(1)] += 1
    return list(c.items())


WHOLE = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z")


def violations(rows):
    seen = {}
    for e, l, x in rows:
        seen.setdefault((e, l), x)
    out = set()
    rules = {"id": WHOLE, "lat": DEC, "lon": DEC, "user": None, "uid": WHOLE, "version": WHOLE, "changeset": WHOLE, "timestamp": TS}
    for (e, l), x in seen.items():
        el = parse(x)
        if el is None:
            out.add((e, l, None, "*", "malformed"))
            continue
        for a, pat in rules.items():
            if a in ("lat", "lon") and el.tag != "node":
                continue
            v = el.get(a)
            if v is None:
                out.add((e, l, el.tag, a, "missing"))
            elif (pat is None and v == "") or (pat is not None and not pat.fullmatch(v)):
                out.add((e, l, el.tag, a, "bad_type"))
        for child, attrs in (("tag", (("k", None), ("v", None))), ("nd", (("ref", WHOLE),))):
            for c in el.findall(child):
                for a, pat in attrs:
                    v = c.get(a)
                    if v is None:
                        out.add((e, l, el.tag, f"{child}.{a}", "missing"))
                    elif (pat is None and v == "") or (pat is not None and not pat.fullmatch(v)):
                        out.add((e, l, el.tag, f"{child}.{a}", "bad_type"))
    return list(out)
