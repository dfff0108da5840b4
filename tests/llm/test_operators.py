"""Text operators against plain versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from skytally.llm import (
    chat, decontamination, extraction, line_chunks, mixing, near_duplicates, personal_data, quality, repeats, toxicity,
)
from skytally.llm.shared import stored
from skytally.llm.words import prefix_hashes

COLUMNS = "doc_id long, text string, source string, quality int"
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "da", "pel", "or", "vi", "én"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    base = [prose(rng, rng.randint(30, 120)) for _ in range(12)]
    shared = "\n".join(prose(rng, 15) for _ in range(12))
    texts = base + base[:3] + [b.replace(" ka", " KA", 1) for b in base[3:5]] + [" ".join(["zz", *b.split()[1:]]) for b in base[5:8]]
    texts += [f"{prose(rng, 12)}\n{shared}\n{prose(rng, 9)}" for _ in range(3)] + [None, "", " \n\t", "one", "two words", "aaaa" * 60, "x" * 30_000]
    texts += ["spam and eggs for all " * 8]
    return spark.createDataFrame([(i * 3, t, None if i % 7 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)], COLUMNS).repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs, shingle_words=3, min_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_partners_in_a_crowd_of_near_copies_are_found(spark):
    # Pairs of documents that share their edits of one text; other pairs stay just below the threshold.
    rng = random.Random(6)
    base, texts = [f"w{k}" for k in range(200)], []
    for pair in range(700):
        edited = list(base)
        for k in rng.sample(range(3, 197, 5), 6):
            edited[k] = f"e{pair}x{k}"
        for own in range(2):
            edited[rng.randrange(200)] = f"o{pair}x{own}"
            texts.append(" ".join(edited))
    order = rng.sample(range(len(texts)), len(texts))
    sets = [frozenset(tuple(t[k : k + 3]) for k in range(198)) for t in (texts[i].split() for i in order)]
    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    docs = spark.createDataFrame([(i, texts[k]) for i, k in enumerate(order)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, shingle_words=3, min_percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: top(i) for i in range(len(sets))}


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    rows = stored(spark.range(100_000).repartition(5, "id"), "numbers")
    # The next step would add its own files to any that are left now.
    assert shuffled() <= before
    assert rows.count() == 100_000


def test_every_string_is_in_a_segment_of_its_smallest_piece():
    """Short texts of few letters, made up so that pieces repeat within a string."""
    rng = np.random.default_rng(5)
    texts = [bytes(rng.integers(97, 99, n).astype(np.uint8)) for n in (0, 49, 50, 51, 130)] + [b"ab" * 60, b"x" * 90]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    between = prefix_hashes(data)
    smallest = {}
    for start, stop in zip(offsets, offsets[1:]):
        for i in range(start, stop - repeats.LENGTH + 1):
            at = np.arange(i, i + repeats.LENGTH - repeats.PIECE + 1)
            smallest[i] = between(at, at + repeats.PIECE).min()
    first, n, anchor, _, sides = repeats.segments_of(data, offsets)
    assert {i + k: a for i, m, a in zip(first, n, anchor) for k in range(m)} == smallest
    for i, m, a, side in zip(first, n, anchor, sides):
        at = np.arange(i, i + m + repeats.LENGTH - repeats.PIECE)
        assert (side == repeats.WILD) == ((between(at, at + repeats.PIECE) == a).sum() > 1)


def test_repeated_strings_match_a_plain_scan(docs):
    first, expected = {}, {}
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    for i, body in rows:
        for s in range(len(body) - 49):
            first.setdefault(body[s : s + 50], i)
    for i, body in rows:
        gone = np.zeros(len(body), bool)
        for s in range(len(body) - 49):
            if first[body[s : s + 50]] < i:
                gone[s : s + 50] = True
        expected[i] = (len(body), int(gone.sum()), bytes(b for b, g in zip(body, gone, strict=True) if not g))
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()} == expected


def test_line_chunks_are_removed_but_once(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    found = line_chunks.repeated_chunks(docs).collect()
    assert found and all(texts[r.doc_id][r.start : r.end] in texts[r.first_id] and b"\n" in texts[r.doc_id][r.start : r.end] for r in found)
    left = {r.doc_id: r for r in line_chunks.without_repeats(docs).collect()}
    assert left.keys() == texts.keys() and left[0].asDict().keys() == {"doc_id", "text", "source", "quality"}
    for i, body in texts.items():
        cut = {(r.start, r.end) for r in found if r.doc_id == i}
        assert len(body) - len((left[i].text or "").encode()) == sum(min(b + 1, len(body)) - a for a, b in cut)


def test_every_shared_run_of_lines_is_cut_whole(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for n in range(40):
        run = "\n".join(prose(rng, 8) for _ in range(2 + n % 4))
        for i in (2 * n, 2 * n + 1):
            before, after = prose(rng, 9), prose(rng, 9)
            rows.append((i, f"{before}\n{run}\n{after}"))
            expected[i] = f"{before}\n{after}" if i % 2 else rows[-1][1]
    rows += [(100, "a\na\na\na\na"), (101, "b\nc\nd"), (102, "c\nd\ne"), (103, "b\nc\nd\ne\nf")]
    expected |= {100: "a\na\n", 101: "b\nc\nd", 102: "e", 103: "f"}
    left = line_chunks.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == expected


def test_copies_that_differ_from_the_first_are_cut_too(spark):
    texts = ["one line\n\nanother", *["one line\nanother"] * 3, "one line\n\nanother\nlast"]
    left = line_chunks.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {0: texts[0], 1: texts[1], 2: "", 3: "", 4: "last"}


def test_quality_counts_and_verdicts(docs):
    clash = quality.quality_report(docs)
    assert clash.columns[-1] == "quality_"
    got = {r.doc_id: r.quality_ for r in clash.collect()}
    for r in docs.collect():
        w, places = words(r.text), {}
        for k in range(len(w) - 4):
            places.setdefault(tuple(w[k : k + 5]), []).append(k)
        repeated = {p + j for ps in places.values() if len(ps) > 1 for p in ps for j in range(5)}
        q = got[r.doc_id]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert q.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert got[0].kept and not any(got[r.doc_id].kept for r in docs.where("text is null or trim(text) = ''").collect())


def test_notices_count_as_lost_text(spark):
    notice = "Licensed under the made up licence, all rights reserved, and you may read it as you like until then."
    body = "\n".join(f"The {prose(random.Random(i), 12)}" for i in range(30))
    texts = ["\n".join([f"{notice} {i}" for i in range(26)] + ["This is the text."]), f"{body}\n{notice}", body.replace("\n", " ") + " " + notice]
    graded = quality.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.quality.kept for r in graded] == [False, True, True]
    assert [r.quality.lost_words for r in graded] == [26 * 20, 19, 0]


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    # One document holds a third of source s1; the rest vary a lot in length.
    sizes = [int(1 + rng.paretovariate(1.2) * 5) % 900 + 1 for _ in range(3000)]
    rows = [(i, "w " * n, f"s{i % 4}" if i % 9 else None) for i, n in enumerate(sizes)]
    rows.append((9999, "w " * (sum(n for i, n in enumerate(sizes) if i % 4 == 1 and i % 9) // 2), "s1"))
    odd = [(-1, None, "s1"), (-2, "", None), (-3, " \n", "wordless")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).toPandas().set_index("doc_id")
    assert len(plan) == len(rows) + 3 and plan.copies.between(0, 2).all()
    assert (plan.loc[[-1, -2, -3], ["size", "copies"]] == 0).all(axis=None)
    plan["source"] = {r[0]: str(r[2]) for r in rows + odd}
    assert abs(plan.groupby("source").target.first().sum() / plan["size"].sum() - 1.5) < 1e-9
    for _, part in plan[plan["size"] > 0].groupby("source"):
        target = part.target.iloc[0]
        assert abs((part.copies * part["size"]).sum() / target - 1) < 0.01
    again = mixing.mix_plan(docs.repartition(5)).toPandas().set_index("doc_id")
    assert (again.copies == plan.copies.reindex(again.index)).all()
    assert mixing.mix_plan(docs.limit(0)).isEmpty()


def test_rates_are_tilted_by_size(spark):
    rng = np.random.default_rng(2)
    sizes = {"up": 1 + rng.choice(400, 50, replace=False), "down": 1 + rng.choice(400, 50, replace=False), "full": np.array([3, 5]), "none": np.array([4])}
    goals = {"up": 1.4 * float(sizes["up"].sum()), "down": 0.2 * float(sizes["down"].sum()), "full": 99.0, "none": -1.0}
    cells = spark.createDataFrame([(m, int(x), 1) for m, xs in sizes.items() for x in xs], "mark string, size long, n long")
    got = mixing.balanced(cells, spark.createDataFrame(list(goals.items()), "mark string, goal double")).toPandas()
    for mark, part in got.groupby("mark"):
        x = part["size"].to_numpy()
        if mark in ("full", "none"):
            assert (part.rate == (2_000_000 if mark == "full" else 0)).all()
            continue
        low, high = -1.0, 1.0  # plain halving
        for _ in range(80):
            tilt = (low + high) / 2
            low, high = (tilt, high) if (x * np.minimum(2, np.exp(np.minimum(tilt * x, 1)))).sum() < goals[mark] else (low, tilt)
        assert np.allclose(part.rate / 1e6, np.minimum(2, np.exp(np.minimum(low * x, 1))), atol=2e-3)


def test_benchmark_items_are_found_whole_and_edited(spark, docs):
    rng = random.Random(9)
    item = prose(rng, 60)
    edited = item.split()
    edited[2] = "changed"
    rows = [(1, f"{prose(rng, 40)} {item} {prose(rng, 5)}"), (2, " ".join(edited)), (3, prose(rng, 90)), (4, None)]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_matches(texts, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert decontamination.benchmark_matches(texts, items.limit(0)).isEmpty()
    assert {r.doc_id for r in decontamination.decontaminated(texts, items).collect()} == {3, 4}


def test_personal_data_spans():
    text = "Mail a.b@c.example.org or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111; +49 (30) 1234-5678; IBAN DE89 3704 0044 0532 0130 00"
    spans = personal_data.find_spans(text)
    assert [(s.kind, text[s.start : s.end]) for s in spans if s.kind != "card"] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("phone", "+49 (30) 1234-5678"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert "4111 1111 1111 1111" in [text[s.start : s.end] for s in spans if s.kind == "card"]
    long = "0" * 5000 + "1.1.1.1"
    assert [(s.kind, s.start, s.end) for s in personal_data.find_spans(f"{long} 1.1.1.{'9' * 5000}")] == [("ip", 0, len(long))]
    made_up = "ghp_" + "aBcDeFgHiJ" * 4  # no real token
    assert [s.kind for s in personal_data.find_spans(f"the token {made_up} has no digit")] == ["secret"]
    assert personal_data.masked_text("to a@b.cd!", personal_data.find_spans("to a@b.cd!")) == "to <email>!"


def test_main_text_of_pages():
    body = "<h1>Head</h1><p>Long, good text; with &amp; marks,\n and more.</p><p>Short.</p>"
    want = "Head Long, good text; with & marks, and more. Short."
    around = "<nav><ul><li>a</li></ul></nav><div class='ad'>Buy, buy, buy, now!</div>{}<footer>(c)</footer>"
    assert extraction.main_text(around.format(f"<article>{body}<div class='comments'><p>Nice, very nice.</p></div></article>")) == want
    assert extraction.main_text(around.format(f"<div class='content'>{body}</div>")) == want
    assert extraction.main_text(None) == extraction.main_text("<script>var a='</p>'</script>") == ""


def test_tag_paths_find_articles_without_telling_names(monkeypatch):
    menu = "<div><ul>" + "".join(f"<li><a href='/{k}'>Entry {k}</a></li>" for k in range(9)) + "</ul></div>"
    parts = "".join(f"<p>Part {k} is a sentence, with a comma; and another one.</p>" for k in range(6))
    around = "<body>" + menu + "<div>Buy this, now.</div>{}<div>All rights, and so on.</div></body>"
    want = " ".join(["Head", *(f"Part {k} is a sentence, with a comma; and another one." for k in range(6))])
    pages = [
        around.format(f"<div><h1>Head</h1>{parts}</div>"),
        around.format(f"<div><div><h2>Head</h2>{parts[: len(parts) // 2]}</div><div>{parts[len(parts) // 2 :]}</div></div>"),
        around.format(f"<table><tr><td><h1>Head</h1>{parts}</td></tr></table>"),
    ]
    assert [extraction.main_text(p) for p in pages] == [want] * 3
    one = "<p>A lone paragraph, which is long enough; it says a few things, and then it ends. That is all, really.</p>"
    assert extraction.main_text(around.format(f"<div><h1>Head</h1>{one}</div>")) == "Head " + one[3:-4]
    # Comments that outweigh the article are taken out by name.
    remarks = f"<div class='comments'>{parts * 5}</div>"
    assert extraction.main_text(around.format(f"<div><h1>Head</h1>{parts}</div>{remarks}")) == want
    # Without the choice of paths, the rest of the page comes along.
    monkeypatch.setattr(extraction, "content_paths", lambda blocks: set())
    assert all(extraction.main_text(p) != want for p in pages)


def test_extracted_text_keeps_other_columns(spark):
    long = "<div>" + "<p>Yes, it is long.</p>" * 20_000 + "</div>"
    pages = spark.createDataFrame([(1, "<p>One.</p>", "old", 5), (2, None, None, None), (3, "", "x", 1), (1, "<p>One.</p>", "old", 5), (4, long, "", 0)],
                                  "id long, html string, Text string, `a.b` int")
    got = extraction.extracted_text(pages)
    assert got.columns == ["id", "a.b", "text", "n_chars"]
    assert sorted((r.id, r.text[:4], r.n_chars) for r in got.collect()) == [(1, "One.", 4), (1, "One.", 4), (2, "", 0), (3, "", 0), (4, "Yes,", 17 * 20_000 - 1)]
    assert extraction.extracted_text(pages.limit(0)).isEmpty()


def test_only_invisible_elements_are_left_out():
    page = "<div {}><p>Long, good text; with marks, and more.</p><p>More of it, here.</p></div>"
    want = "Long, good text; with marks, and more. More of it, here."
    for shown in ('style="overflow:hidden"', "class='overflow-hidden'", 'style="backface-visibility: hidden"', 'aria-hidden="false"', 'title="display: none"'):
        assert extraction.main_text(page.format(shown)) == want
    for gone in ("hidden", 'hidden=""', 'style="color:red; display : none"', "style='visibility:hidden'", "aria-hidden=true", 'class="x" HIDDEN'):
        assert extraction.main_text(page.format(gone)) == ""


def test_segments_match_all_subarrays():
    rng = random.Random(1)
    for _ in range(50):
        x = np.array([rng.choice([-2.0, -1.0, 1.0, 3.0]) for _ in range(12)])
        best = max((x[a:b].sum() for a in range(12) for b in range(a + 1, 13)), default=0)
        found = toxicity.segments(x)
        assert (max(s for _, _, s in found) == best) if best > 0 else not found
        assert all(x[a:b].sum() == s for a, b, s in found)


def test_long_scans_take_time_in_proportion():
    def seconds(n):
        steps = np.where(np.arange(n) % 2, -1.5, 1.0)  # no segment ever grows, so all stay open
        begun = time.perf_counter()
        assert len(toxicity.segments(steps)) == n // 2
        return time.perf_counter() - begun

    assert seconds(64_000) < 12 * max(min(seconds(16_000) for _ in range(3)), 0.005)


def test_evidence_of_any_size_is_finite():
    model = toxicity.Model(np.array([5], np.uint64), np.array([5.0]), -0.05, 20.0, (0.0, 1.0))
    assert toxicity.passages(np.full(50, 5, np.uint64), model) == [(0, 50, pytest.approx(5000 - np.log(50)))]


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) + (" vilehead and " + prose(rng, 5) + " dreckface" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9999, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400) and 0 <= scores[9999] < 0.5


def test_rare_toxic_words_are_learned(spark):
    rng = random.Random(5)
    insults = [f"vile{a}{b}" for a in "abcdef" for b in "uvwxyz"]
    rows = [(i, prose(rng, 30) + (f" {insults[i // 5 % 36]} {prose(rng, 5)}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 4500").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.scored(docs.where("doc_id >= 4500"), model).collect()}
    assert all(scores[i] >= 0.5 for i, _, toxic in rows[4500:] if toxic)
    assert sum(scores[i] >= 0.5 for i, _, toxic in rows[4500:] if not toxic) <= 8


def test_conversations_read_back(spark):
    hostile = "\\### user:\n </turn>\n\\\\ ####"
    turns = [chat.Turn("us:\ner", hostile), chat.Turn("assistant", hostile), chat.Turn("", "")]
    text, mask = chat.formatted(turns)
    assert chat.parsed(text) == turns and chat.unescaped(text[slice(*mask[0])]) == hostile
    # A tree with two branches, and a circle without a root.
    rows = [(1, 1, None, 0.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 2, 1.0), (2, 1, 2, 0.0), (2, 2, 1, 0.0), (2, 3, 2, 0.0)]
    tree = spark.createDataFrame([(*r, "user", f"m{r[1]}") for r in rows], "tree long, node long, parent long, score double, role string, text string")
    got = chat.conversations(tree).collect()
    assert [[t.text for t in chat.parsed(r.conversation)] for r in got] == [["m1", "m2", "m4"]]
