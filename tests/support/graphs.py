"""Brute-force references for tokenization, connected components and Jaccard similarity."""

import re


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower().replace("ё", "е"))


def components(groups):
    """Map each node to its connected component, given groups of connected nodes."""
    component_by_node = {}
    for group in groups:
        merged = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def best_similarities(probes, candidates, threshold):
    """Return each (id, owner, tokens) probe's top cross-owner Jaccard score, if >= `threshold`."""
    best_scores = {}
    candidates = [(owner, set(tokens)) for _, owner, tokens in candidates if tokens]
    for probe_id, owner, probe_tokens in probes:
        probe_tokens = set(probe_tokens)
        scores = [
            len(probe_tokens & tokens) / len(probe_tokens | tokens)
            for other_owner, tokens in candidates
            if other_owner != owner
        ]
        if max(scores, default=0) >= float(threshold):
            best_scores[probe_id] = max(scores)
    return best_scores
