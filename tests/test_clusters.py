"""Entity clusters on built graphs: long chains, hubs and isolated entries."""

from collections import defaultdict

import pyarrow as pa

from leakledger.functions import companies
from leakledger.functions.batches import PIECE_ROWS


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for site, key, url in rows:
        node = (site, key)
        parent[find(("n", node))] = find(("k", key))
        if url:
            host = url.split("//", 1)[1].split("/")[0].lower()
            host = host[4:] if host.startswith("www.") else host
            parent[find(("n", node))] = find(("h", host))
    members = defaultdict(list)
    for site, key, _ in rows:
        members[find(("n", (site, key)))].append((site, key))
    out = {}
    for group in members.values():
        nodes = set(group)
        least = min(k for _, k in nodes)
        for n in nodes:
            out[n] = (least, len(nodes))
    return out


def test_company_keys_are_made_in_small_pieces():
    names = pa.array([f" Acme  {i}" for i in range(1000)] + [None])
    pieces = list(companies._company_key_udf.func(iter([names])))
    assert max(map(len, pieces)) <= PIECE_ROWS
    assert [k for piece in pieces for k in piece.to_pylist()] == [f"acme {i}" for i in range(1000)] + [None]
