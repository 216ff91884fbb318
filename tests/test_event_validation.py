"""Game events against their templates, compared with the same rules in plain Python."""

import json
import re
from datetime import datetime

from driftline.plans.generate import play_event_validation
from driftline.sinks.tables import run_table
from tests import brute as B
from tests.compare import assert_same


def fits(value, f):
    kind, is_int = f["kind"], isinstance(value, int) and not isinstance(value, bool)
    if value is None:
        return True
    if kind == "constant":
        return value == f["constant"]
    if kind == "uuid":
        return isinstance(value, str) and re.fullmatch("[0-9a-fA-F]{32}", value.replace("-", "")) is not None
    if kind == "sequence":
        return is_int and value >= f["int_lo"]
    if kind == "int_range":
        if isinstance(value, str):
            end = re.search("[0-9]+$", value)
            value = int(end[0]) if end else None
        return isinstance(value, int) and value is not True and value is not False and f["int_lo"] <= value <= f["int_hi"]
    if kind == "decimal_range":
        return isinstance(value, (int, float)) and not isinstance(value, bool) and f["dec_lo"] <= value < f["dec_hi"]
    if kind == "choice":
        return value in f["choices"]
    if kind == "boolean":
        return isinstance(value, bool)
    if kind == "timestamp_range":
        try:
            at = datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%f%z")
        except (TypeError, ValueError):
            return False
        return B.us(f["ts_lo"]) <= B.us(at) < B.us(f["ts_hi"])
    if kind == "struct":
        return isinstance(value, dict)
    if kind == "array":
        return isinstance(value, list) and f["int_lo"] <= len(value) <= f["int_hi"] and all(x in f["choices"] for x in value)
    return True


def judge(row, specs):
    attributes = dict(row["attributes"] or {})
    try:
        event = json.loads(B.text_of(row["payload"]))
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return [], "bad_json"
    own = [f for f in specs if str(f["template_id"]) == attributes.get("template")]
    if not own:
        return [], "no_template"
    event.setdefault("schema", attributes.get("schema"))
    fitting, seen = set(), set()
    for f in own:
        value = event
        for part in f["field_path"].split("."):
            value = value.get(part) if isinstance(value, dict) else None
        seen.add(f["field_path"])
        if fits(value, f):
            fitting.add(f["field_path"])
    wrong = sorted(seen - fitting)
    return wrong, "invalid_field" if wrong else None


def test_validation(spark, tables, tmp_path):
    specs = B.rows(tables, "event_templates")
    events = [r for r in B.rows(tables, "messages") if r["topic"] == "play-events"]
    expected = [(r["message_id"], r["received_at"], *judge(r, specs)) for r in events]
    assert_same(play_event_validation(spark, tables, run_dir=str(tmp_path)), expected)
    reasons = [e[3] for e in expected]
    assert None in reasons and "bad_json" in reasons
    assert spark.table(run_table("quarantine", str(tmp_path))).count() == sum(r is not None for r in reasons)
