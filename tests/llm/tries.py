"""Reference implementation that builds a conversation trie by enumerating every prefix."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict


def trie_by_brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected ``build_prefix_trie`` rows for conversations of (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    leaf_counts, words_saved = Counter(), Counter()
    for node, conv_ids in conv_ids_by_node.items():
        word_count = len(node[-1][1].encode().split()) if node else 0
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += node not in child_counts
            words_saved[node[:depth]] += (len(conv_ids) - 1) * word_count
    rows = []
    for node, conv_ids in conv_ids_by_node.items():
        terminal_ids = ",".join(
            str(cid) for cid in conv_ids if len(conversations[cid]) == len(node)
        )
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        totals = len(conv_ids), child_counts[node], leaf_counts[node], words_saved[node]
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                *totals,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)
