"""XML bodies of device messages: one streaming parse per body.

Spark's ``xpath_*`` functions throw on malformed input and expand DTD
entities, and ``from_xml`` accepts trailing junk and a second root, so they
cannot guard a queue of untrusted bodies.  The helpers here run the C
``expat`` parser once per body inside Arrow-batched pandas UDFs and hand
Spark plain columns; all further logic (casts, routing, closing) is built-in
Spark expressions.

A body is *well formed* when it is not NULL or empty and is one XML
document: a single root element, matched tags, quoted attributes, declared
namespace prefixes, only predefined or character entities, no DTD.  Leading
and trailing white space and an XML declaration are allowed.

Element names are compared by local name (prefix and namespace dropped).
"""

from __future__ import annotations

import xml.parsers.expat as expat
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

XML_SPACE = " \t\r\n"
# Device ids and routes are read as text of at most this many characters.
ID_TEXT_CHARS = 50


class _Reject(Exception):
    pass


def _refuse_dtd(*_args):
    raise _Reject("DTD not allowed")


def _local(name: str) -> str:
    # With a namespace separator expat reports "uri local" or plain "local".
    return name.rsplit(" ", 1)[-1]


def _parser(start, end, chars):
    p = expat.ParserCreate("UTF-8", " ")
    p.StartDoctypeDeclHandler = _refuse_dtd
    p.EntityDeclHandler = _refuse_dtd
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    p.buffer_text = True
    return p


def _run(p, body) -> bool:
    if body is None or not isinstance(body, str):
        return False
    text = body.lstrip(XML_SPACE)
    if not text:
        return False
    try:
        p.Parse(text.encode("utf-8", "surrogatepass"), True)
    except (expat.ExpatError, _Reject, UnicodeError, ValueError):
        return False
    return True


class _Walker:
    """Event handler that records what the message jobs need from a body.

    * ``root``: local name of the root element,
    * ``device``: string value of the first element child of a ``Params``
      child of a root ``Data`` (None when there is none),
    * ``route``: local name of the first child of a root ``Data`` whose
      local name is not ``Params``,
    * with ``shred``: the children of the root and of its first ``Params``
      as ``(position, local name, string value)``,
    * with ``payload``: the first-occurrence children of the route element
      (``fields``) and the elements at ``item_path`` below it (``items``).
    """

    def __init__(self, shred: bool = False, payload: bool = False, item_path: tuple = ()):
        self.path: list[str] = []
        self.root = None
        self.device = None
        self.route = None
        self.shred = shred
        self.payload = payload
        self.children: list[tuple] = []
        self.params_children: list[tuple] = []
        self.fields: dict[str, str] = {}
        self.params: dict[str, str] = {}
        self.root_fields: dict[str, str] = {}
        self.items: list[dict] = []
        self._item_path = tuple(item_path)
        self._caps: list[list] = []   # open captures: [depth, text parts, sink]
        self._pos = [0]               # element-child counter of each open element
        self._params_seen = False
        self._in_first_params = False
        self._in_route = False
        self._device_open = False
        self._item = None
        self._item_seen: set = set()

    def start(self, name, _attrs):
        local = _local(name)
        self._pos[-1] += 1
        position = self._pos[-1]
        self._pos.append(0)
        self.path.append(local)
        depth = len(self.path)
        if depth == 1:
            self.root = local
            return
        if depth == 2 and self.payload and local not in self.root_fields:
            self._caps.append([depth, [], ("root_field", local)])
        if self.root != "Data":
            return
        if depth == 2:
            self._in_first_params = local == "Params" and not self._params_seen
            if local == "Params":
                self._params_seen = True
            elif self.route is None:
                self.route = local
                self._in_route = True
            if self.shred:
                self._caps.append([depth, [], ("child", position, local)])
            return
        parent = self.path[1]
        if depth == 3 and parent == "Params":
            if self.device is None and not self._device_open:
                self._device_open = True
                self._caps.append([depth, [], ("device",)])
            if self.shred and self._in_first_params:
                self._caps.append([depth, [], ("param", position, local)])
            if self.payload and self._in_first_params and local not in self.params:
                self._caps.append([depth, [], ("param_field", local)])
            return
        if not (self.payload and self._in_route):
            return
        if depth == 3 and local not in self.fields:
            self._caps.append([depth, [], ("field", local)])
        if self._item_path:
            rel = tuple(self.path[2:])
            n = len(self._item_path)
            if rel == self._item_path:
                self._item, self._item_seen = {}, set()
            elif (self._item is not None and len(rel) == n + 1 and rel[:n] == self._item_path
                  and local not in self._item_seen):
                self._item_seen.add(local)
                self._caps.append([depth, [], ("item_field", local)])

    def end(self, _name):
        depth = len(self.path)
        while self._caps and self._caps[-1][0] == depth:
            _, parts, sink = self._caps.pop()
            self._store(sink, "".join(parts))
        if self._item is not None and tuple(self.path[2:]) == self._item_path:
            self.items.append(self._item)
            self._item = None
        if depth == 2:
            self._in_route = False
            self._in_first_params = False
        self.path.pop()
        self._pos.pop()

    def chars(self, data):
        for cap in self._caps:
            cap[1].append(data)

    def _store(self, sink, text):
        kind = sink[0]
        if kind == "device":
            self.device = text
            self._device_open = False
        elif kind == "child":
            self.children.append((sink[1], sink[2], text))
        elif kind == "param":
            self.params_children.append((sink[1], sink[2], text))
        elif kind == "field":
            self.fields.setdefault(sink[1], text)
        elif kind == "item_field" and self._item is not None:
            self._item.setdefault(sink[1], text)
        elif kind == "param_field":
            self.params.setdefault(sink[1], text)
        elif kind == "root_field":
            self.root_fields.setdefault(sink[1], text)


def _walk(body, **kw):
    w = _Walker(**kw)
    ok = _run(_parser(w.start, w.end, w.chars), body)
    return ok, w


class _Inspector:
    """Minimal handler for :func:`inspect_body`.

    Python callbacks run only until both the device id text and the route
    are known; the rest of the document is still checked for well-formedness
    by expat, without calling back into Python.
    """

    __slots__ = ("p", "depth", "root", "device", "route", "parent2", "_cap", "_cap_depth",
                 "_seen_device")

    def __init__(self):
        self.p = expat.ParserCreate("UTF-8", " ")
        self.p.StartDoctypeDeclHandler = _refuse_dtd
        self.p.EntityDeclHandler = _refuse_dtd
        self.p.StartElementHandler = self.start
        self.p.EndElementHandler = self.end
        self.p.CharacterDataHandler = self.chars
        self.p.buffer_text = True
        self.depth = 0
        self.root = self.device = self.route = self.parent2 = None
        self._cap = None
        self._cap_depth = 0
        self._seen_device = False

    def start(self, name, _attrs):
        self.depth += 1
        d = self.depth
        if d == 1:
            self.root = _local(name)
            if self.root != "Data":
                self._stop()
            return
        if d == 2:
            local = _local(name)
            self.parent2 = local
            if local != "Params" and self.route is None:
                self.route = local
                self._maybe_stop()
        elif d == 3 and self.parent2 == "Params" and not self._seen_device:
            self._seen_device = True
            self._cap = []
            self._cap_depth = 3

    def end(self, _name):
        if self._cap is not None and self.depth == self._cap_depth:
            self.device = "".join(self._cap)
            self._cap = None
            self._maybe_stop()
        self.depth -= 1

    def chars(self, data):
        if self._cap is not None:
            self._cap.append(data)

    def _maybe_stop(self):
        if self.route is not None and self._seen_device and self._cap is None:
            self._stop()

    def _stop(self):
        self.p.StartElementHandler = None
        self.p.EndElementHandler = None
        self.p.CharacterDataHandler = None


def inspect_body(body: str | None) -> tuple:
    """``(well_formed, root, device_text, route)`` of one body.

    ``device_text`` and ``route`` are cut to 50 characters.  All are None
    when the body is not well formed.
    """
    w = _Inspector()
    if not _run(w.p, body):
        return False, None, None, None
    dev = w.device[:ID_TEXT_CHARS] if w.device is not None else None
    route = w.route[:ID_TEXT_CHARS] if w.route is not None else None
    return True, w.root, dev, route


def shred_body(body: str | None) -> list[tuple] | None:
    """Children of a root ``Data`` and of its first ``Params``.

    A list of ``(parent, position, local_name, text)``; None when the body is
    not well formed or its root is not ``Data``.
    """
    ok, w = _walk(body, shred=True)
    if not ok or w.root != "Data":
        return None
    return ([("Data", p, n, t) for p, n, t in w.children]
            + [("Params", p, n, t) for p, n, t in w.params_children])


def payload_body(body: str | None, item_path: tuple = ()) -> dict | None:
    """The payload record of a well-formed body, None otherwise.

    Keys: ``root`` and ``root_fields`` (first child per local name of the
    root, for any root), and for a root ``Data``: ``route``, ``fields``
    (first child per local name of the route element, as string values),
    ``params`` (the same for the first ``Params``) and ``items`` (in
    document order, the elements at ``item_path`` below the route element,
    each a dict of its children's first string values).
    """
    ok, w = _walk(body, payload=True, item_path=tuple(item_path))
    if not ok:
        return None
    return {"root": w.root, "root_fields": w.root_fields, "route": w.route,
            "fields": w.fields, "params": w.params, "items": w.items}


INSPECT_TYPE = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("root", T.StringType()),
    T.StructField("device_text", T.StringType()),
    T.StructField("route", T.StringType()),
])


def _parse_once(function: Callable[[pd.Series], pd.DataFrame], schema: T.StructType) -> Callable[[Column], Column]:
    """A column function that parses every body exactly once.

    Spark would move a filter on a parsed field below the parsing and so parse
    twice; it leaves functions that it must not repeat where they are.
    """
    return F.pandas_udf(function, schema).asNondeterministic()


def _inspect(bodies: pd.Series) -> pd.DataFrame:
    rows = [inspect_body(b) for b in bodies]
    return pd.DataFrame(rows, columns=["well_formed", "root", "device_text", "route"])


_inspect_udf = _parse_once(_inspect, INSPECT_TYPE)


def inspect_xml(body: Column | str) -> Column:
    """Struct ``<well_formed, root, device_text, route>`` for a body column."""
    return _inspect_udf(F.col(body) if isinstance(body, str) else body)


SHRED_TYPE = T.StructType([
    T.StructField("parent", T.ArrayType(T.StringType())),
    T.StructField("position", T.ArrayType(T.IntegerType())),
    T.StructField("local_name", T.ArrayType(T.StringType())),
    T.StructField("text", T.ArrayType(T.StringType())),
])


@F.pandas_udf(SHRED_TYPE)
def _shred_udf(bodies: pd.Series) -> pd.DataFrame:
    out = {"parent": [], "position": [], "local_name": [], "text": []}
    for b in bodies:
        rows = shred_body(b)
        if rows is None:
            for k in out:
                out[k].append(None)
            continue
        out["parent"].append([r[0] for r in rows])
        out["position"].append([r[1] for r in rows])
        out["local_name"].append([r[2] for r in rows])
        out["text"].append([r[3] for r in rows])
    return pd.DataFrame(out)


def shred_xml(body: Column | str) -> Column:
    """Array of ``<parent, position, local_name, text>`` structs (NULL if not a Data document)."""
    s = _shred_udf(F.col(body) if isinstance(body, str) else body)
    return F.arrays_zip(s["parent"].alias("parent"), s["position"].alias("position"),
                        s["local_name"].alias("local_name"), s["text"].alias("text"))


def payload_xml(body: Column | str, fields: list[str] = (), item_path: tuple = (),
                item_fields: list[str] = (), params: list[str] = (),
                root_fields: list[str] = (), root: str | None = "Data") -> Column:
    """Struct of payload texts read from one parse of each body.

    One string field per name in ``fields`` (children of the route element),
    ``params`` (children of the first ``Params``, as ``param_<name>``) and
    ``root_fields`` (children of the root, as ``root_<name>``); each is the
    string value of the first child with that local name, NULL when absent.
    With ``item_path``: ``item_count`` and one ``items_<name>`` string array
    per name in ``item_fields``, aligned by item; ``root`` is the root's
    local name.  Every field, ``root`` included, is NULL for a body that is
    not well formed or whose root's local name is not ``root`` when that is
    given, so ``root IS NOT NULL`` tells parsed documents apart.
    """
    fields, item_fields, item_path = list(fields), list(item_fields), tuple(item_path)
    params, root_fields = list(params), list(root_fields)
    struct_fields = ([T.StructField("root", T.StringType())]
                     + [T.StructField(f, T.StringType()) for f in fields]
                     + [T.StructField(f"param_{f}", T.StringType()) for f in params]
                     + [T.StructField(f"root_{f}", T.StringType()) for f in root_fields])
    if item_path:
        struct_fields.append(T.StructField("item_count", T.IntegerType()))
        struct_fields += [T.StructField(f"items_{f}", T.ArrayType(T.StringType()))
                          for f in item_fields]
    rtype = T.StructType(struct_fields)
    names = [f.name for f in struct_fields]

    def one(b):
        rec = payload_body(b, item_path)
        if rec is None or (root is not None and rec["root"] != root):
            return None
        row = [rec["root"]] + [rec["fields"].get(f) for f in fields]
        row += [rec["params"].get(f) for f in params]
        row += [rec["root_fields"].get(f) for f in root_fields]
        if item_path:
            items = rec["items"]
            row.append(len(items))
            row += [[it.get(f) for it in items] for f in item_fields]
        return row

    def payloads(bodies: pd.Series) -> pd.DataFrame:
        rows = [one(b) for b in bodies]
        cols = {n: [None if r is None else r[i] for r in rows] for i, n in enumerate(names)}
        return pd.DataFrame(cols, columns=names)

    return _parse_once(payloads, rtype)(F.col(body) if isinstance(body, str) else body)
