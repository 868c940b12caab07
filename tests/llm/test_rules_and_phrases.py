"""Quality rules, collocations and conversation repair against plain Python versions."""

import heapq
import itertools
import re
from collections import Counter, defaultdict

import pytest

from kelvin.llm.conversations import arcs, cheapest_edits, repair_conversations
from kelvin.llm.line_rules import apply_quality_rules
from kelvin.llm.phrases import collocations

WORD = re.compile("[^\x20\x09-\x0d]+")


def figures(text):
    words = WORD.findall(text or "")
    runs = defaultdict(list)
    for i in range(len(words) - 2):
        runs[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules_equal_a_plain_version(spark):
    # Made-up texts: a menu that most documents of one source share, repeats, odd white space and empty texts.
    menu = "Home | Products | Contact\nAll rights reserved by the shop"
    own = [" ".join(f"w{(i * 7 + j * j) % 97}x{j}" for j in range(60)) for i in range(40)]
    texts = [(i, "shop", f"{menu.upper() if i % 2 else menu}\n{t}") for i, t in enumerate(own)]
    texts += [(100 + i, "shop", f"{menu}\n{menu}\n{'menu ' * i}") for i in range(12)]
    texts += [(200, "blog", menu + "\n" + own[0]), (201, None, None), (202, "blog", ""), (203, "blog", "a b c a b c a b c a\x0bb\x0cc"),
              (203, "blog", "x y " * 5000), (None, "blog", "# & é" * 30), (205, "blog", "\n\n a\r\n a\r\n a"), (206, "blog", " ".join(own[:9]))]
    docs = spark.createDataFrame([(*t, "z", "z") for t in texts], "doc_id bigint, source string, text string, host string, lines string")
    rows = apply_quality_rules(docs, share=0.5, least=10).collect()
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows))
    assert got == sorted((i is None, i or 0, *figures(t)) for i, _, t in texts)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        menus = {0: 1} if r.doc_id is not None and r.doc_id < 100 else {0: 2} if r.doc_id is not None and r.doc_id < 200 else {0: 0}
        assert r.common_chars == menus[0] * len(re.sub(r"\s", "", menu))
        assert r.kept == (not r.base_failed and r.common_chars < 0.5 * r.word_chars)
    assert sum(r.kept for r in rows) == 42
    left = [(i, "\n".join(line for line in (t or "").split("\n") if source != "shop" or line.lower() not in menu.lower().split("\n")))
            for i, source, t in texts]
    assert sorted((r.doc_id or -1, r.left_text) for r in rows) == sorted((i or -1, t) for i, t in left)
    assert apply_quality_rules(docs.limit(0)).count() == 0


def plain_collocations(docs, least, top, inside):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= inside * a and p in (q[:-1], q[1:]) for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_version(spark):
    # Made-up texts over few words, so that phrases recur, with odd characters and empty texts.
    words = ["New", "york", "TIMES", "the", "of", "é", " x", "a\x00b", "日本", "\U0001f600", ""]
    texts = [("en" if i % 3 else "de", "".join(words[(i * i + j * (i % 7 + 1)) % len(words)] + " \t,.\n  "[(i + j) % 7] for j in range(90))) for i in range(60)]
    texts += [(None, "New York Times. " * 300), ("en", None), ("en", ""), ("", " of the of the " * 20), ("en", "the " * 4000)]
    docs = spark.createDataFrame([(*t, "z") for t in texts], "lang string, text string, first string")
    for least, top, inside in ((10, 2000, 50), (3, 7, 90)):
        got = sorted(map(tuple, collocations(docs, least, top, inside).collect()))
        assert got == plain_collocations(texts, least, top, inside)
    assert collocations(docs.limit(0)).count() == 0


def cheapest_by_search(initials, faults):
    """Edits in order of cost and alphabet, until some repair the conversation."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, read, state = heapq.heappop(heap)
        if read == len(faults) and state in (0, 3):
            return cost, edits
        if (read, state) not in seen:
            seen.add((read, state))
            for edit, price, after, to in arcs(initials, faults, read, state):
                heapq.heappush(heap, (cost + price, edits + edit, after, to))


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_equal_a_search(length):
    for initials in itertools.product("sua ", repeat=length):
        for faults in itertools.product(range(4), repeat=min(length, 2)):
            faults = [*faults, *([0] * (length - len(faults)))]
            cost, audit, written = cheapest_edits("".join(initials), faults)
            assert (cost, audit) == cheapest_by_search("".join(initials), faults)


def test_repaired_conversations(spark):
    # Made-up chats with every kind of fault.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
             (2, 0, "user", "What now?"), (2, 0, "user", "What now?"), (2, 3, "assistant", "Wait and"),
             (3, None, "assistant", "Yes."), (3, 5, None, None), (3, 7, "user", "No!"),
             (4, 1, "user", "One."), (4, 2, "user", "Two."), (None, 1, "", "x."), (5, 1, "user", "\x0b \t")]
    turns += [(6, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(4000)]
    df = spark.createDataFrame([(*t, "z", 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, turns string, cost int")
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    figures = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items() if i != 6}
    assert figures == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (1, 1, 0, 0, 2, 10, "IKDKI"),
                       4: (0, 0, 0, 0, 1, 3, "KR"), None: (0, 0, 0, 0, 0, 4, "D"), 5: (0, 1, 0, 0, 0, 4, "D")}
    assert [tuple(t) for t in got[4].turns] == [("user", "One."), ("assistant", "Two.")]
    assert [tuple(t) for t in got[3].turns] == [("user", ""), ("assistant", "Yes."), ("user", "No!"), ("assistant", "")]
    assert got[6].cost == 6 and len(got[6].turns) == 4002 and got[6].audit == "I" + "K" * 4000 + "I"
    assert repair_conversations(df.limit(0)).count() == 0
