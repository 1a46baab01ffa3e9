import random
import re

from tests.llm.conftest import documents
from tickwright.llm import near_duplicates


def word_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    """Smallest reachable key of each document, from all pairs."""
    sets, group = {key: word_set(text) for key, text in rows}, {key: key for key, _ in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_groups_match_brute_force(spark):
    draw = random.Random(7)
    rows, base = [], []
    for i in range(240):
        if i % 4 == 0:
            base = [f"w{draw.randint(0, 500)}" for _ in range(draw.randint(1, 120))]
        words = list(base)
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = draw.choice(["New", "other", "Words"])
        rows.append((1000 - i, " ".join(words)))
    rows += [(2000, ""), (2001, None), (2002, "Short text"), (2003, "short\ttext"), (2004, " ")]
    docs = documents(spark, [(k, t, None, None) for k, t in rows])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == brute_force(rows, 85)


def test_close_pairs_in_crowded_buckets_are_found(spark):
    """Letters from one template meet in large buckets, where the two of each pair are by far the closest."""
    draw = random.Random(2)
    template, rows = [f"t{i}" for i in range(400)], []
    for pair in range(150):
        letter = list(template)
        for start in draw.sample(range(0, 400, 5), 3):
            letter[start:start + 5] = [f"p{pair}n{start + j}" for j in range(5)]
        changed = list(letter)
        changed[draw.randrange(400)] = "changed"
        rows += [(pair, " ".join(letter)), (1000 - pair, " ".join(changed))]
    docs = documents(spark, [(k, t, None, None) for k, t in rows])
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [pair for pair in range(150) if got[pair] != got[1000 - pair]] == []
    linked = {k: group for k, (_, group) in brute_force(rows, 85).items()}
    assert all(linked[k] == linked[group] for k, group in got.items())


def test_long_chain_of_links_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (900, 902)], "a long, b long")
    got = {r.node: r.component for r in near_duplicates.connected(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 902: 900}


def test_dropping_keeps_one_with_all_columns(odd_documents, no_documents):
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 8]
    assert near_duplicates.group_near_duplicates(no_documents).count() == 0


def test_rows_with_a_repeated_key_are_dropped_by_their_own_text(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, first), (1, first), (2, first), (2, second), (3, third), (3, third), (4, ""), (4, "")]
    kept = near_duplicates.drop_near_duplicates(documents(spark, [(k, t, None, None) for k, t in rows]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, first), (2, second), (3, third), (4, ""), (4, "")]
