"""Slow, plain versions of text operations to compare the library with."""


def tokens(text):
    return (text or "").encode().lower().split()


def shingle_set(text, n):
    w = tokens(text)
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def components(texts, n, percent):
    """texts: id -> text. id -> smallest id that links lead to."""
    sets = {i: shingle_set(t, n) for i, t in texts.items()}
    low = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and low[i] != low[j]:
                a, b = sorted((low[i], low[j]))
                low = {k: a if v == b else v for k, v in low.items()}
    return low
