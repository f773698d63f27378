"""Document jobs against plain-Python versions. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from measure_lake.llm import line_rules, line_spread, near_duplicates, ring_shards

DDL = "doc_id long, text string, lang string, source string, n_chars long, kept string, component string"


def frame(spark, rows):
    """rows: (doc_id, text, source); kept and component are columns whose names the jobs use too."""
    return spark.createDataFrame([(i, t, None, s, None, "x", None) for i, t, s in rows], DDL)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [sentence(rng, rng.choice([30, 80, 200])) for _ in range(12)]
    found = [None, "", " \n\t", "one", "one two three", "One Two\x0bthree", *base, base[0], base[0].upper()]
    for text in base[:8]:
        for edits in (1, 2, 4, 8):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "zz"
            found.append(" ".join(words))
    found += ["loop the same eight words again and again now " * 20, "a\nb\na\n\nb\na", sentence(rng, 30_000)]
    return [(i * 3 % 101, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(found)]


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(spark, rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_near_duplicates(frame(spark, [*rows, rows[7], (None, rows[7][1], "s")])).collect()
    assert len(found) == len(rows) + 2
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found if r["doc_id"] is not None} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in group if group[i] == i)


def test_texts_just_under_the_threshold_are_not_compared_with_every_near_copy(spark, monkeypatch):
    """Each of 30 texts has a similarity of 0.73 to each of 30 copies, which link with each other."""
    rng = random.Random(21)
    base = sentence(rng, 100).split()
    changed = lambda i, places: " ".join(f"new{i}" if k in places else w for k, w in enumerate(base))
    copies = [(i, changed(i, {6 + i}), "s") for i in range(30)]
    others = [(100 + i, changed(100 + i, {50 + i % 15, 75 + i // 2}), "s") for i in range(30)]
    compared, link = [], near_duplicates.link_buckets

    def counted(shared, check, *facts):
        return link(shared, lambda pairs: (compared.append(pairs.count()), check(pairs))[1], *facts)

    monkeypatch.setattr(near_duplicates, "link_buckets", counted)
    found = near_duplicates.group_near_duplicates(frame(spark, copies + others)).collect()
    assert {r["component_id"] for r in found if r["doc_id"] < 100} == {0}
    assert all(r["component_id"] >= 100 for r in found if r["doc_id"] >= 100)
    assert sum(compared) < 300


def test_text_counts(spark, rows):
    expected = {}
    for i, text, _ in rows:
        words, lines = (text or "").replace("\x0b", " ").split(), [x for x in (text or "").split("\n") if x.strip()]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        expected[i] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    found = line_rules.judge_documents(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in found} == expected


def test_lines_that_a_host_repeats(spark):
    rng = random.Random(2)
    banner = sentence(rng, 12)
    pages = [(i, f"{sentence(rng, 40)}\n{banner} {i}", "h") for i in range(30)]
    depleted = [(100 + i, f"{banner} 7\n{banner} 8\n{sentence(rng, 1)}", "h") for i in range(3)]
    copies = [(200 + i, pages[0][1].replace(banner, "other words"), "h") for i in range(40)]
    docs = frame(spark, [*pages, *depleted, *copies])
    kept = {r["doc_id"]: r["text"] for r in line_rules.apply_rules(docs, max_documents=10).collect()}
    assert set(kept) == {i for i, _, _ in [*pages, *copies]}
    assert all(banner not in t for t in kept.values())


def test_a_line_with_the_longest_word_of_its_pages_counts_each_page(spark):
    rng = random.Random(4)
    notice = "see https://example.org/terms-of-use-and-privacy"
    docs = frame(spark, [(i, f"{sentence(rng, 40)}\n{notice}", "h") for i in range(12)])
    assert all(r["frequent_at"] == [1] for r in line_rules.judge_documents(docs, max_documents=11).collect())
    assert all(r["frequent_at"] is None for r in line_rules.judge_documents(docs, max_documents=12).collect())


def test_spaces_do_not_count_as_removed_text(spark):
    """Of each page's 60 letters the shared line holds 40: with its spaces, 79."""
    rng = random.Random(6)
    letters = lambda n: " ".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    shared = letters(40)
    docs = frame(spark, [(i, f"{shared}\n{letters(20)}", "h") for i in range(12)])
    assert all(r["kept"] and r["frequent_at"] == [0] for r in line_rules.judge_documents(docs, max_documents=5).collect())


def test_boilerplate_on_many_sites(spark):
    rng = random.Random(3)
    shared, rare = sentence(rng, 8), sentence(rng, 8)
    rows = [(i, f"{shared}\n{sentence(rng, 40)}\n{rare if i < 8 else ''}", f"s{i}") for i in range(30)]
    copies = [(100 + i, "a page that was copied\nto all sites", f"s{i}") for i in range(20)]
    found = {r["doc_id"]: r for r in line_spread.remove_boilerplate(frame(spark, [*rows, *copies, (999, None, None)]), min_sites=9).collect()}
    assert all(found[i]["text"] == t.split("\n", 1)[1] and found[i]["n_removed_lines"] == 1 for i, t, _ in rows)
    assert all(found[i]["text"] == t for i, t, _ in copies) and found[999]["text"] is None


def test_boilerplate_goes_whatever_its_share(spark):
    rng = random.Random(7)
    notice = sentence(rng, 60)
    short = [(i, f"{notice}\n{sentence(rng, 5)}", f"s{i}") for i in range(12)]
    page = sentence(rng, 30)
    copies = [(100 + i, f"{notice}\n{page}", f"s{i}") for i in range(12)]
    found = {r["doc_id"]: r["text"] for r in line_spread.remove_boilerplate(frame(spark, [*short, *copies])).collect()}
    assert found == {i: t.split("\n")[1] for i, t, _ in [*short, *copies]}


@pytest.mark.parametrize("shared_id", [7, None])
def test_rows_that_share_an_id_keep_their_own_text(spark, shared_id):
    """Of the two rows with one id, only the first holds the notice that many pages share."""
    rng = random.Random(11)
    notice, bodies = sentence(rng, 10), [sentence(rng, 40) for _ in range(14)]
    pages = [(100 + i, f"{notice}\n{bodies[i]}", f"s{i}") for i in range(12)]
    both = [(shared_id, f"{notice}\n{bodies[12]}", "s0"), (shared_id, f"{bodies[13]}\n{bodies[0]}", "s0")]
    expected = {bodies[12], both[1][1]}
    own = lambda df: {r["text"] for r in df.collect() if r["doc_id"] == shared_id}
    assert own(line_spread.remove_boilerplate(frame(spark, pages + both))) == expected
    one_host = [(i, text, "h") for i, text, _ in pages + both]
    assert own(line_rules.apply_rules(frame(spark, one_host), max_documents=10)) == expected


def test_near_copies_of_texts_that_share_an_id_are_found(spark):
    rng = random.Random(12)
    first, second, other = (sentence(rng, 60) for _ in range(3))
    rows = [(1, first, "s"), (1, second, "s"), (5, second + " end", "s"), (3, second.upper() + " stop", "s"), (8, other, "s"), (8, other, "s")]
    groups = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates.group_near_duplicates(frame(spark, rows)).collect())
    assert groups == [(1, 1), (1, 1), (3, 1), (5, 1), (8, 8), (8, 8)]
    left = near_duplicates.drop_near_duplicates(frame(spark, rows))
    assert sorted(r["text"] for r in left.collect()) == sorted([first, second, other])


def test_shards_are_level_and_move_little(spark):
    docs = frame(spark, [*((i, f"t{i}", "s") for i in range(3000)), (7, None, None), (None, "", None)])
    placed = {n: ring_shards.assign_shards(spark, docs, n_shards=n).collect() for n in (8, 9)}
    for n, rows in placed.items():
        slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(n)}
        assert all(x == list(range(len(x))) for x in slots.values()) and len(rows) == 3002
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    before, after = ({r["doc_id"]: r["shard"] for r in placed[n]} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.45 * len(before)


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert near_duplicates.group_near_duplicates(docs).count() == 0
    assert line_rules.apply_rules(docs).count() == 0
    assert line_spread.remove_boilerplate(docs).count() == 0
    assert ring_shards.assign_shards(spark, docs).count() == 0
