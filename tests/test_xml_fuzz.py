"""The body inspector against an ElementTree reading, on generated documents."""

from __future__ import annotations

from xml.sax.saxutils import escape

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.xml import inspect_body, shred_body
from tests import oracle_messages as O

NAMES = st.sampled_from(["Data", "Params", "DeviceID", "Sale", "p:Sale", "Clock", "X", "Lines"])
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=8)


def _element(depth: int):
    if depth == 0:
        return st.tuples(NAMES, TEXT, st.just([]))
    return st.tuples(NAMES, TEXT, st.lists(st.deferred(lambda: _element(depth - 1)), max_size=3))


def _render(node) -> str:
    name, text, children = node
    inner = escape(text) + "".join(_render(c) for c in children)
    return f"<{name}>{inner}</{name}>"


def _document(root):
    # Made-up documents: a root with generated children, declaring the p prefix.
    name, text, children = root
    body = escape(text) + "".join(_render(c) for c in children)
    return f'<{name} xmlns:p="urn:p">{body}</{name}>'


@settings(max_examples=300, deadline=None)
@given(_element(3), st.integers(0, 3))
def test_inspector_matches_elementtree(root, cut):
    doc = _document(root)
    if cut:
        doc = doc[:-cut]  # truncated copies are malformed on purpose
    tree = O.parse(doc)
    ok, root_name, device, route = inspect_body(doc)
    assert ok == (tree is not None)
    if tree is None:
        return
    assert root_name == O._local(tree.tag)
    assert device == O.device_text(tree)
    assert route == O.route_of(tree)
    shred = shred_body(doc)
    if O._local(tree.tag) != "Data":
        assert shred is None
    else:
        assert [r for r in shred if r[0] == "Data"] == [
            ("Data", i, O._local(c.tag), "".join(c.itertext())) for i, c in enumerate(tree, 1)]
