"""Pure-Python reference implementation of spelling variant grouping."""

from collections import Counter


def generate_single_edits(word, alphabet):
    """Return all strings one insertion, deletion or substitution away from ``word``."""
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        head + letter + rest
        for head, tail in splits
        for rest in (tail, tail[1:])
        for letter in ["", *alphabet]
    }
    return edits - {word}


def build_variant_groups(occurrences, min_length=5, min_count=3):
    """Group spelling variants and return sorted ``(word, form, root, n, n_near, form_n)`` tuples."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    forms = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in sorted(counts.items())
    ]
