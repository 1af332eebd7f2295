"""Pure Python reference implementation of the conversation trie."""

from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256


def build_conversation_paths(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Group ``conv_id, turn, role, text`` rows into ordered (role, text) pairs per conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(entry[2:] for entry in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie_report(paths: dict[int, tuple]) -> list[tuple]:
    """Return the sorted report rows for the trie built from ``paths``, one per node."""
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    parents = {node[:-1] for node in ids_by_prefix if node}
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if paths[conv_id] == node
        )
        rows.append(
            (
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                sum(len(prefix) == len(node) + 1 for prefix in subtree),
                sum(prefix not in parents for prefix in subtree),
                sum(
                    (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                    for prefix in subtree
                    if prefix
                ),
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)
