"""Brute-force reference for message outcomes, written independently of the engine.

Parses each body with ElementTree and applies the outcome and closing rules
row by row in pandas.  Only for small test inputs.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pandas as pd

FAILURES = {"malformed_xml", "bad_device_id", "no_payload", "no_handler"}
TERMINAL = FAILURES | {"end_dialog"}


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def parse(body):
    """Root element, or None when the body is not one well-formed document without DTD."""
    if body is None or not isinstance(body, str):
        return None
    text = body.lstrip(" \t\r\n")
    if not text or "<!DOCTYPE" in text:
        return None
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def device_text(root):
    if root is None or _local(root.tag) != "Data":
        return None
    for child in root:
        if _local(child.tag) == "Params":
            for g in child:
                return "".join(g.itertext())[:50]
    return None


def route_of(root):
    if root is None or _local(root.tag) != "Data":
        return None
    for child in root:
        if _local(child.tag) != "Params":
            return _local(child.tag)[:50]
    return None


def device_id(text):
    if text is None:
        return None
    t = text.strip()
    if t == "":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def outcomes(queue: pd.DataFrame, registry: pd.DataFrame) -> pd.DataFrame:
    enabled = set(registry.loc[registry["enabled"], "route_name"])
    df = queue.drop_duplicates("seq").copy()
    rows = []
    for r in df.itertuples(index=False):
        mt = r.message_type
        kind = mt if mt in ("device_data", "broker_error", "end_dialog") else "ignored"
        root = parse(r.body) if kind in ("device_data", "broker_error") else None
        dtext = device_text(root) if kind == "device_data" else None
        dev = device_id(dtext)
        route = route_of(root) if kind == "device_data" else None
        if kind == "end_dialog":
            out = "end_dialog"
        elif kind == "ignored":
            out = "ignored"
        elif root is None:
            out = "malformed_xml"
        elif kind == "broker_error":
            out = "broker_error"
        elif dtext is not None and dev is None:
            out = "bad_device_id"
        elif route is None:
            out = "no_payload"
        elif route not in enabled:
            out = "no_handler"
        else:
            out = "routed"
        rows.append({"seq": r.seq, "conversation_id": r.conversation_id,
                     "enqueued_at": r.enqueued_at, "message_type": mt, "body": r.body,
                     "device_text": dtext, "device_id": dev, "route": route,
                     "well_formed": root is not None, "outcome_alone": out})
    o = pd.DataFrame(rows)
    closes = (o[o["outcome_alone"].isin(TERMINAL)].sort_values("seq")
              .groupby("conversation_id").head(1)[["conversation_id", "seq", "outcome_alone"]]
              .rename(columns={"seq": "close_seq", "outcome_alone": "close_reason"}))
    closes["close_seq"] = closes["close_seq"].astype("Int64")
    o = o.merge(closes, on="conversation_id", how="left")
    after = o["close_seq"].notna() & (o["seq"] > o["close_seq"]).fillna(False)
    o["outcome"] = o["outcome_alone"].where(~after, "after_close")
    o["device_id"] = o["device_id"].astype("Int64")
    return o
