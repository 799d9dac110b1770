"""Each corpus operator on small rows made up for the test, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeline.llm import (chat_format, components, decontamination, exact_dedup, near_dedup, packing, secrets, sharding,
                           url_filters)
from ridgeline.llm.text import explode_shingles
from ridgeline.sources.tables import settled

DOCS = "doc_id long, text string, score int, slot string, kept string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, wordless and long texts, copies, a near copy, and columns that clash with results."""
    long = prose(1, 30_000)
    texts = [(1, prose(2, 200)), (2, prose(2, 200)), (3, prose(2, 200) + " end"), (4, None), (5, ""), (6, "!!!"), (7, "???"),
             (8, long), (9, long.replace(" ", "  ")), (10, "one two"), (11, prose(3, 200)), (11, prose(3, 200)), (None, "no id"), (None, "no id")]
    return spark.createDataFrame([(i, t, 0, "x", None) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, nothing):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert rows == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (7, 7, 1, True),
                    (8, 8, 1, True), (9, 9, 1, True), (10, 10, 1, True), (11, 11, 2, True), (None, None, 2, True)}
    assert exact_dedup.duplicate_groups(nothing).count() == 0
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 12


def test_text_digest_is_of_the_text(spark):
    row = spark.createDataFrame([("é\n",)], "text string").select(exact_dedup.text_digest(F.col("text"))).first()
    assert row[0] == hashlib.sha256("é\n".encode()).hexdigest()


def test_near_duplicates(docs, nothing):
    classes = {r.doc_id: (r.class_id, r.kept) for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [classes[i] for i in (1, 2, 3)] == [(1, True), (1, False), (1, False)]
    assert classes[4] == (4, True) and classes[5] == (4, False) and classes[6] == (6, True) and classes[7] == (7, True)
    assert classes[8] == (8, True) and classes[9] == (8, False)
    assert near_dedup.near_duplicate_classes(nothing).count() == 0
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_near_duplicates_lose_no_link(spark):
    """Edited copies against all pairs compared by shingle sets."""
    rng, texts = random.Random(5), []
    for base in range(25):
        words = prose(100 + base, 300).split()
        for copy in range(4):
            edited = list(words)
            for _ in range(copy * 2):
                edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10 ** 6)}"
            texts.append(" ".join(edited))
    rows = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r.class_id for r in rows}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(alike) > 40 and all(found[a] == found[b] for a, b in alike)
    assert all(a // 4 == b // 4 for a, b in found.items())


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    """Most of every text is one passage, so most groups of alike texts have a leader unlike them."""
    passage, texts = prose(900, 80), []
    for base in range(1500):
        own = prose(1000 + base, 20).split()
        texts += [f"{passage} {' '.join(own)}", f"{passage} {' '.join(own[:11])} {prose(5000 + base, 9)}"]
    rows = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert [i for i in range(0, len(texts), 2) if found[i] != found[i + 1]] == []
    assert all(found[i] == i for i in range(0, len(texts), 2))


def near_family(size: int, seed: int) -> list[str]:
    """Copies of one text with so many edits that their similarity lies on both sides of 0.8."""
    rng, base, texts = random.Random(seed), prose(seed, 400).split(), []
    for _ in range(size):
        edited = list(base)
        for at in rng.sample(range(400), rng.randint(3, 6)):
            edited[at] = f"edit{rng.randrange(10 ** 6)}"
        texts.append(" ".join(edited))
    return texts


def test_near_duplicates_in_a_large_family(spark, monkeypatch):
    """Pairs compared grow with the family, not with its square, and nearly every pair above the threshold is in one class."""
    compared = []
    verify = near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    pairs = []
    for size in (300, 600):
        texts = near_family(size, 8000)
        rows = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        pairs.append(sum(compared))
        compared.clear()
    found = {r.doc_id: r.class_id for r in rows}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert 0.1 < len(alike) / (600 * 599 / 2) < 0.9
    assert sum(found[a] == found[b] for a, b in alike) >= 0.98 * len(alike)
    assert pairs[1] < 2.5 * pairs[0] and pairs[1] < 20 * 600


def test_near_duplicates_that_no_leader_joins(spark):
    """In a large family whose similarities lie on both sides of the threshold, every pair above it shares a class."""
    texts = near_family(250, 8100)
    rows = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r.class_id for r in rows}
    lists = [np.unique([hash(tuple(w[i:i + 5])) for i in range(len(w) - 4)]) for w in map(str.split, texts)]
    shared = [(a, b, len(np.intersect1d(lists[a], lists[b], assume_unique=True))) for a in range(len(texts)) for b in range(a)]
    alike = [(a, b) for a, b, both in shared if both >= 0.8 * (len(lists[a]) + len(lists[b]) - both)]
    assert len(alike) > 5_000 and [(a, b) for a, b in alike if found[a] != found[b]] == []


def test_bitmaps_bound_the_shingles_that_differ():
    rng = np.random.default_rng(4)
    shingles = rng.integers(0, 2 ** 63, 1000).astype(np.uint64)
    one, other = shingles[:600], shingles[50:700]
    first, empty, second = near_dedup.bitmaps(np.concatenate([one, other]), np.array([600, 600, 1250]))
    differing = sum(int(x).bit_count() for x in (first ^ second).view(np.uint64))
    assert 120 < differing <= 150 and not empty.any()


def test_rows_that_share_an_id_go_by_their_text(spark):
    text = prose(300, 100)
    table = spark.createDataFrame([(1, text), (2, text + " more"), (2, prose(301, 100))], "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(table).orderBy("doc_id").collect()] == [(1, text), (2, prose(301, 100))]


def test_components_join_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in components.components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(100, 100), (101, 100)}


def test_components_take_one_round_for_stars(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "settled", lambda df, job: stored.append(job) or settled(df, job))
    links = spark.createDataFrame([(1, i) for i in range(2, 9)] + [(20, 21)], "a long, b long")
    assert {(r.node, r.component) for r in components.components(links).collect()} == {(i, 1) for i in range(1, 9)} | {(20, 20), (21, 20)}
    assert len(stored) == 1


def test_contained_items(spark, docs, nothing):
    passage, other = prose(50, 40), prose(51, 40)
    held = spark.createDataFrame([(20, prose(60, 3000) + " " + passage.upper() + ", " + prose(61, 3000), 0, "", ""), (21, prose(62, 50), 0, "", "")], DOCS)
    items = spark.createDataFrame([(1, passage, 0), (2, other, 0), (3, "too short", 0), (4, None, 0), (None, prose(62, 50), 0), (1, passage, 0)],
                                  "item_id long, text string, doc_id int")
    both = docs.unionByName(held)
    assert [(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(both, items).collect()] == [(20, 1, 1.0)]
    assert decontamination.drop_contaminated(both, items).count() == both.count() - 1
    assert decontamination.contained_items(nothing, items).count() == 0
    assert decontamination.contained_items(both, items.limit(0)).count() == 0


def test_item_is_found_without_its_smallest_hashes(spark):
    """12 of 15 shingles are just enough, whichever they are."""
    words = prose(70, 19).split()
    runs = [" ".join(words[i:i + 5]) for i in range(15)]
    hashed = explode_shingles(spark.createDataFrame(list(enumerate(runs)), "run long, text string"), "text", "run").collect()
    held = [runs[r.run] for r in sorted(hashed, key=lambda r: r.shingle)[3:]]
    docs = spark.createDataFrame([(1, " filler ".join(held)), (2, " filler ".join(held[1:]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [(r.doc_id, r.shared_shingles) for r in decontamination.contained_items(docs, items).collect()] == [(1, 12)]


def test_short_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "It was Forty-two, they said."), (2, "forty or two"), (3, "two"), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, "they"), (3, "?"), (4, "was forty two they")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()} == {(1, 1), (1, 2), (1, 4)}


def test_shards_are_even_and_stable(docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 200
    placed = sharding.place(docs, names)
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 1000)


def test_url_rules(spark):
    urls = {"http://A.Example.net/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "ftp://example.net/": ("example.net", "/", "net/", "block"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "x://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://casino-1.org": ("casino-1.org", "", "casino", "block"),
            "http://h.org/a://b.net/c": ("h.org", "/a://b.net/c", None, "allow")}
    rules = [url_filters.site_rule(*s) for s in url_filters.SITES] + [url_filters.host_word_rule("casino")]
    table = spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, rule int")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge(table, rules).collect()} == urls
    assert url_filters.judge(table.limit(0), rules).count() == 0


def test_site_rules_in_any_letter_case(spark):
    table = spark.createDataFrame([("http://www.example.net/a",)], "url string")
    assert url_filters.judge(table, [url_filters.site_rule("Example.NET/", "block")]).first().verdict == "block"
    with pytest.raises(ValueError):
        url_filters.judge(table, [url_filters.Rule("any", "block", "a", (), 1)])


def test_chat_round_trip(spark):
    """Texts full of control strings, made up for the test."""
    rng = random.Random(3)
    texts = ["".join(rng.choice(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "\n", "é", "a "]) for _ in range(12)) for _ in range(60)] + ["", None]
    rows = spark.createDataFrame([(i // 5, i % 5, rng.choice(["user", "assistant", "a\n%0Ab", None]), t) for i, t in enumerate(texts)],
                                 "conv_id long, turn int, role string, text string")
    said: dict = {}
    for r in rows.orderBy("conv_id", "turn").collect():
        said.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    done = chat_format.render(chat_format.canonical_turns(chat_format.message_records(rows), "conv_id"), "conv_id")
    back = done.select("conv_id", chat_format.parse(F.col("formatted")).alias("turns"),
                       chat_format.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in back} == said
    assert all(r.learned == "".join(t for role, t in said[r.conv_id] if role == "assistant") for r in back)


def test_layouts_become_turns(spark):
    """Records of three layouts, made up for the test."""
    rows = spark.createDataFrame(
        [(1, "Add", "1 2", "3", None, "x"), (2, "Hi", None, "Yes", None, "x"), (3, None, None, None, [("human", "Q"), ("gpt", "A")], "x"), (4, None, None, None, None, "x")],
        "id int, instruction string, input string, output string, conversations array<struct<`from`:string,value:string>>, layout string")
    turns = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(rows, "id").collect()}
    assert turns == {1: [("user", "Add\n\n1 2"), ("assistant", "3")], 2: [("user", "Hi"), ("assistant", "Yes")], 3: [("user", "Q"), ("assistant", "A")], 4: None}


def test_packing_is_a_partition_of_the_ids(docs, nothing):
    from ridgeline.llm.tokens import encoder
    rows = packing.pack(docs, packing.default_tokenizer(), capacity=256).collect()
    words, by_doc, by_sequence = encoder(packing.default_tokenizer()), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.where("doc_id not in (11)").collect():
        ids = [i for _, part in sorted(by_doc[r.doc_id]) for i in part]
        assert ids == words.tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
    for parts in by_sequence.values():
        ends = [sum(p) for p in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(nothing, packing.default_tokenizer()).count() == 0


def test_differencing_gives_near_equal_windows():
    rng = random.Random(1)
    sizes = [rng.randint(1, 2000) for _ in range(500)]
    groups = packing.windows_for(sizes, 4096)
    assert sorted(i for g in groups for i in g) == list(range(500))
    assert max(sum(sizes[i] for i in g) for g in groups) <= 4096 and len(groups) <= sum(sizes) / 4096 * 1.05 + 1


def test_secret_spans(spark):
    """Credentials made up for the test."""
    random_key = "q7Rz0LmX2vTn9KcB4sWd8YhG"
    texts = ['é password: "hunter22" x', "token=abc Secret = abcdef", f"key AKIA{'A1' * 8} {'0af3' * 6}", f"use {random_key} now",
             "id 123e4567-e89b-12d3-a456-426614174000 thequickbrownfoxjumpsoverthelazydog", "", None, "secret=token: abcdefgh"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, secrets.KINDS[s.kind], s.end) for s in r.known + r.random] for r in secrets.scan(table).collect()}
    assigned = re.compile(secrets.ASSIGNED.replace("(?i:", "(?:"), re.I)
    for i, text in enumerate(texts):
        want = [(m.start(), "assign", m.end()) for m in assigned.finditer(text or "") if len(m[1]) >= 6]
        assert [s for s in found[i] if s[1] == "assign"] == want
    assert found[2] == [(4, "access", 24), (25, "hex", 49)] and found[3] == [(4, "random", 28)]
    assert found[4] == found[5] == found[6] == []


def plain_random_spans(text: str) -> list[tuple]:
    """Random-looking strings of a text of ASCII characters without secrets of a known form, by counting every window."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text):
        string = m[0]
        level = next(bits for pattern, bits in secrets.CLASSES if re.fullmatch(pattern, string))
        if not re.search("[0-9]|[a-z][A-Z]", string) or any(re.fullmatch(p, string) for p in secrets.ALLOWED):
            continue
        windows = (Counter(string[i:i + 20]) for i in range(len(string) - 19))
        if level < 5 and max(-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows) >= level - 1e-12:
            found.append((m.start(), m.end()))
    return found


def test_random_strings_by_direct_count(spark):
    rng, texts = random.Random(8), []
    for alphabet in ["0123456789", "abcdef0123456789", "abcdefghijklmnop0123", "ABCXYZ019", "abcdEFGHijkl", "aaab1", "abcXYZ0189+/=-_"]:
        texts += [" ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(15, 60))) for _ in range(20)) for _ in range(10)]
    texts = [re.sub("[0-9a-f]{24,}|AKIA", lambda m: m[0][:20], t) for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in secrets.scan(table).collect()}
    assert found == {i: plain_random_spans(t) for i, t in enumerate(texts)} and sum(map(len, found.values())) > 200


def test_secrets_in_very_long_texts(spark):
    """Strings made up for the test: a megabyte without a break, random and plain, a long path, and tens of thousands of matches."""
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    unbroken = "".join(rng.choices(letters, k=1_000_000))
    known = re.search(f"{secrets.ACCESS_KEY}|{secrets.LONG_HEX}", unbroken)
    texts = [unbroken, "zy1" * 300_000, "some/path/of/words/" * 50_000, " ".join("%032x" % rng.getrandbits(128) for _ in range(50_000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: ([(s.start, s.end) for s in r.known], [(s.start, s.end) for s in r.random]) for r in secrets.scan(table).collect()}
    assert time.monotonic() - start < 60
    assert known is None and found[0] == ([], [(0, 1_000_000)]) and found[1] == found[2] == ([], [])
    assert found[3] == ([(33 * i, 33 * i + 32) for i in range(50_000)], [])


def test_ids_equal_the_tokenizer_on_odd_texts():
    """Texts made up for the test: letters that gain marks, combining marks, control characters, punctuation and spaces."""
    from ridgeline.llm.tokens import encoder
    rng, words = random.Random(10), encoder(packing.default_tokenizer())
    parts = ["İ", "i", "\u0307", "\u0958", "\ufb2a", "ß", "Σ", "a", "B", "é", "e\u0301", ".", ",", "'s", "'", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "1", "漢", "😀", "<|endoftext|>", "-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(20_000)]
    found = words.encode(pa.array(texts))
    assert [t for t, ids in zip(texts, found) if ids.tolist() != words.tokenizer.encode(t, add_special_tokens=False).ids] == []
