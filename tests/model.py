"""Plain-Python models of the replication rules, applied one message at a time.

They are deliberately naive (a loop over sorted events) and serve as the brute-force reference
for the set-based Spark operators.
"""

from __future__ import annotations

import json

KEY_FIELDS = {"operation", "module"}


def _reject_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def loads(text):
    """JSON value of ``text``, or raises ValueError (duplicate keys and NaN are invalid)."""
    if text is None:
        raise ValueError("null")

    def bad_constant(c):
        raise ValueError(c)

    return json.loads(text, object_pairs_hook=_reject_dupes, parse_constant=bad_constant)


def classify_change(key, value, mapped):
    """(action, reason, module, source_id) of one change message."""
    try:
        k = loads(key)
    except ValueError:
        return "reject", "bad_key", None, None
    if not isinstance(k, dict) or set(k) - KEY_FIELDS:
        return "reject", "bad_key", None, None
    op, module = k.get("operation"), k.get("module")
    if not isinstance(op, str) or not (module is None or isinstance(module, str)):
        return "reject", "bad_key", None, None
    try:
        v = loads(value)
    except ValueError:
        v = ValueError
    if op == "update":
        sid = v.get("id") if isinstance(v, dict) and isinstance(v.get("id"), str) else None
    elif op == "delete":
        sid = v if isinstance(v, str) else None
    else:
        return "skip", None, module, None
    if module is None or module not in mapped:
        return "reject", "unmapped_module", module, sid
    if sid is None:
        return "reject", "bad_value", module, None
    return ("upsert" if op == "update" else "delete"), None, module, sid


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def mapped_fields(value_obj, copy_fields, match_field, source_id, owner):
    out = {f: text_of(value_obj.get(f)) for f in copy_fields}
    out["assigned_user_id"] = owner
    out[match_field] = source_id
    return out


def replay(replica_rows, events, mappings, owner):
    """Final replica rows (dicts with module, id, record_no, fields) after applying ``events``
    (sorted dicts with module, source_id, op in {'update','delete'}, value) one by one.  New rows
    get id None."""
    rows = [dict(r) for r in replica_rows]
    for r in rows:
        r["fields"] = loads(r["fields"])
    for e in events:
        copy_fields, match_field = mappings[e["module"]]
        cands = [r for r in rows if r["module"] == e["module"] and text_of(r["fields"].get(match_field)) == e["source_id"]]
        cands.sort(key=lambda r: r["record_no"] if r["record_no"] is not None else float("inf"))
        if e["op"] == "delete":
            if cands:
                rows.remove(cands[0])
            continue
        m = mapped_fields(loads(e["value"]), copy_fields, match_field, e["source_id"], owner)
        if cands:
            cands[0]["fields"].update(m)
        else:
            rows.append({"module": e["module"], "id": None, "record_no": None, "fields": m})
    return rows


def merge(stored: dict, patch: dict) -> dict:
    """Recursive merge: objects on both sides merge, anything else in the patch replaces."""
    out = dict(stored)
    for k, v in patch.items():
        cur = out.get(k)
        out[k] = merge(cur, v) if isinstance(v, dict) and isinstance(cur, dict) else v
    return out
