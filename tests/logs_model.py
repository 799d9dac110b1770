"""Plain-Python statement of the log rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict


def strict_loads(text: str):
    """Parse JSON, rejecting repeated keys, NaN/Infinity and (as json does) leading zeros."""
    def no_repeats(pairs):
        out = {}
        for k, v in pairs:
            if k in out:
                raise ValueError("repeated key")
            out[k] = v
        return out

    def no_constants(name):
        raise ValueError(name)
    return json.loads(text, object_pairs_hook=no_repeats, parse_constant=no_constants)


def parse(body: str):
    try:
        return True, strict_loads(body)
    except ValueError:
        return False, None


def records_by_file(lines):
    """file_path -> (error count, list of records in line order)."""
    out = defaultdict(lambda: [0, []])
    for file_path, line_number, body in sorted(lines, key=lambda r: (r[0], r[1])):
        ok, value = parse(body)
        entry = out[file_path]
        if not ok:
            entry[0] += 1
        elif isinstance(value, list):
            entry[1].extend(value)
        else:
            entry[1].append(value)
    return out


def landed_records(lines):
    return [rec for errors, recs in records_by_file(lines).values() if errors == 0 for rec in recs]


def _obj(x):
    return x if isinstance(x, dict) else {}


def _text(x):
    if x is None or isinstance(x, (dict, list)):
        return None if x is None else json.dumps(x)
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def fact_rows(records):
    """Query facts without the generated ids, in the job/query order of each record."""
    rows = []
    for rec in records:
        rec = _obj(rec)
        if rec.get("k") != "qp-batch-summary":
            continue
        v = _obj(rec.get("v"))
        jobs = v.get("jobs") if isinstance(v.get("jobs"), list) else []
        seen = Counter()
        ts = dt.datetime.fromisoformat(rec["ts"]) if isinstance(rec.get("ts"), str) else None
        for job in jobs:
            job = _obj(job)
            queries = job.get("queries") if isinstance(job.get("queries"), list) else []
            qid = job.get("query-id")
            for i, q in enumerate(queries):
                q = _obj(q)
                seen[qid] += 1
                last = i == len(queries) - 1
                elapsed = job.get("elapsed")
                rows.append((ts, _text(rec.get("pid")), rec.get("user"), rec.get("sess"), qid, seen[qid],
                             (float(elapsed) if elapsed is not None else None) if last else 0.0,
                             job.get("owner-dashboard"), job.get("owner-worksheet"), job.get("owner-component"),
                             q.get("cache-hit"), q.get("protocol-id"), q.get("query-compiled")))
    return rows


def session_rows(facts):
    groups = defaultdict(list)
    for f in facts:
        groups[(f[2], f[3])].append(f)
    out = []
    for (user, sess), fs in groups.items():
        times = [f[0] for f in fs if f[0] is not None]
        lo, hi = (min(times), max(times)) if times else (None, None)
        dur = None if lo is None else int((hi.replace(microsecond=0) - lo.replace(microsecond=0)).total_seconds())
        out.append((user, sess, lo, hi, dur, len(fs)))
    return out
