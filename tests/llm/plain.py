"""The corpus jobs' results worked out in plain Python, one comparison at a time."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import permutations


def digest(text):
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[lowered(text)].append(doc_id)
    return {
        (i, max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]), digest(lowered(t)))
        for i, t in docs
    }


BASE = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def secrets(docs):
    rows = set()
    for doc_id, text in docs:
        found = []
        for n, (kind, (pattern, group, least)) in enumerate(BASE.items()):
            hits = [m for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
            found += [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for m in hits]
        counts = [sum(n == k for _, n, _ in found) for k in range(3)]
        rows.add((doc_id, *counts, digest(",".join(s for _, _, s in sorted(found)))))
    return rows


def benchmark_leaks(docs, items, size=10):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for start in range(max(1, len(own) - size + 1) if own else 0):
            windows[tuple(own[start : start + size])].add(str(item))
    rows = set()
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for start in range(len(own) - length + 1):
                if (w := tuple(own[start : start + length])) in windows:
                    hit.update(range(start, start + length))
                    found |= windows[w]
        rows.add((doc_id, len(own), len(hit), len(found), digest(",".join(sorted(found))), bool(hit)))
    return rows


def repeated_passages(docs, size=50):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        for start in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][start : start + size]), i)
    rows = set()
    for i, own in words.items():
        gone = set()
        for start in range(len(own) - size + 1):
            if first[tuple(own[start : start + size])] < i:
                gone.update(range(start, start + size))
        rows.add((i, len(own), len(gone), digest(" ".join(w for n, w in enumerate(own) if n not in gone))))
    return rows


def shingles(text, size=3):
    own = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not own:
        return frozenset()
    return frozenset(tuple(own[n : n + size]) for n in range(max(1, len(own) - size + 1)))


def near_copies(docs, percent=90, size=3):
    sets = {i: shingles(t, size) for i, t in docs}
    component = {i: i for i in sets}
    holders = defaultdict(list)
    for i, own in sorted(sets.items()):
        shared = defaultdict(int)
        for s in own:
            for other in holders[s]:
                shared[other] += 1
            holders[s].append(i)
        for other, both in shared.items():
            if 100 * both >= percent * (len(own) + len(sets[other]) - both) and component[i] != component[other]:
                low, high = sorted((component[i], component[other]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {(i, len(own), component[i]) for i, own in sets.items()}


def token_round_trip(docs, tokenizer):
    rows = set()
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        rows.add((doc_id, len(ids), digest(packed), digest(decoded)))
    return rows


def sequences_of_best_fit(lengths, capacity):
    """How many sequences best fit needs, piece by piece."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [n for n, room in enumerate(free) if room >= length]
        if fits:
            free[min(fits, key=free.__getitem__)] -= length
        else:
            free.append(capacity - length)
    return len(free)


def failed_filters(docs):
    """The letters of the filters that each row (doc_id, text) fails."""
    failed = []
    for doc_id, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in docs)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": earlier,
        }
        failed.append({letter for letter, fails in tests.items() if fails})
    return failed


def filter_interactions(docs, parts, good, toxic):
    failed, rows, removed_by = failed_filters(docs), [], defaultdict(int)
    for part in set(parts):
        own = [n for n, p in enumerate(parts) if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                fails = [n for n in own if letter in failed[n]]
                removed = [n for n in left if letter in failed[n]]
                left = [n for n in left if letter not in failed[n]]
                counts = len(left), len(removed), len(fails) - len(removed), sum(failed[n] == {letter} for n in fails)
                lost = sum(docs[n][0] in good for n in removed), sum(docs[n][0] in toxic for n in removed)
                rows.append((part, order, step, *counts, *lost))
                removed_by[part, letter] += len(removed)
    return {(*row, removed_by[row[0], row[1][row[2] - 1]]) for row in rows}


def aligned_tokens(docs, a, b, a_bytes, b_bytes):
    """``a`` and ``b`` encode a text; every token is compared with every other."""
    found, holders, described = {}, defaultdict(set), []
    for row, (doc_id, text) in enumerate(docs):
        groups = []
        if text:
            sides, ends = [a(" " + text), b(text)], []
            for ids, spelled in zip(sides, (a_bytes, b_bytes)):
                ends.append([sum(map(len, map(spelled.__getitem__, ids[: n + 1]))) for n in range(len(ids))])
            whole = (" " + text).encode()
            if all(b"".join(map(s.__getitem__, ids)) == whole for ids, s in zip(sides, (a_bytes, b_bytes))):
                start = 0
                for cut in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([[i for i, e in zip(*side) if start < e <= cut] for side in zip(sides, ends)])
                    start = cut
        links = [(i, j) for of_a, of_b in groups for i in of_a for j in of_b]
        for pair in links:
            holders[pair].add(row)
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        sizes = (sum(len(g[n]) for g in groups) for n in (0, 1))
        described.append((doc_id, *sizes, len(groups), len(links), digest(listed) if listed else ""))
        found[row] = links
    highest = defaultdict(int)
    for (i, _), rows in holders.items():
        highest[i] = max(highest[i], len(rows))
    counts = [[(i, len(holders[i, j])) for i, j in found[row]] for row in range(len(docs))]
    return [(*d, sum(highest[i] == n for i, n in c), sum(n for _, n in c)) for d, c in zip(described, counts)]
