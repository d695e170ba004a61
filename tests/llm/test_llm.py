"""Training-data operators against brute-force versions on small made-up rows, odd ones included."""

import collections
import gzip
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import decontamination, extraction, language, mixing, private_data, quality, quotations, simhash, substrings, warc

VOCABULARY = "river stone light paper winter garden window story market bridge table music letter corner engine forest".split()


def made_up_texts(seed, n=40):
    """Invented texts with copies, edited copies, shared passages, blanks and NULL."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(VOCABULARY) + str(rng.randrange(30)) for _ in range(rng.randrange(1, 90))) for _ in range(n)]
    passage = " ".join(f"shared{k}" for k in range(20))
    texts += [texts[3], texts[3], texts[5] + " more", f"{texts[7]} {passage} {texts[8]}", f"{passage}\n{texts[9]}", passage * 3]
    return [*texts, "", None, " \t\n ", "one"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(list(enumerate(made_up_texts(1))), "doc_id long, text string").withColumn("text_id", F.lit(1))


def test_repeated_passages_match_brute_force(spark, docs):
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    first = {}
    for i, w in rows:
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, w in rows:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeated_passages(docs).collect()}
    assert got == want and any(x[1] for x in want.values())
    assert substrings.remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("period", [p for p in substrings.COVERS if p > 1])
def test_covers_have_every_difference(period):
    cover = substrings.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_duplicate_groups_match_all_pairs(spark, docs):
    got = {r.doc_id: r for r in simhash.group_near_duplicates(docs).collect()}
    assert len(got) == docs.count()
    group = {i: i for i in got}
    for _ in got:
        for a in got:
            for b in got:
                if (got[a].fp ^ got[b].fp).bit_count() <= 3 if got[a].fp ^ got[b].fp >= 0 else ((got[a].fp ^ got[b].fp) % 2**64).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[i] == got[i].component_id for i in got):
            break
    assert group == {i: r.component_id for i, r in got.items()}


def test_near_duplicates_go_and_texts_with_missing_or_repeated_ids_stay(spark):
    a, b, c, d, e = (" ".join(random.Random(k).choices(VOCABULARY, k=60)) for k in range(5))
    rows = [(None, a, "x"), (None, b, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"), (9, d, "x"), (None, c, "y"), (3, e, "x"), (2, e, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(None, a, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"), (2, e, "y")]
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_crowded_cells_lose_no_pair(spark):
    rng = random.Random(3)
    base = rng.getrandbits(62)
    points = sorted({base ^ sum(1 << b for b in rng.sample(range(62), rng.randrange(4))) for _ in range(60)})
    want = {(a, b) for a in points for b in points if a < b and (a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in points], "fp long")
    assert {tuple(r) for r in simhash.near_fingerprints(table, dense=5).collect()} == want


def test_archives_return_chunked_payloads(spark):
    pages = [(1, "u", b"x" * 2500), (2, None, b"x" * 2500), (3, "v\r\n", None), (4, "w", bytes(range(256)) * 9), (5, "w", b"")]
    captures = spark.createDataFrame(pages, "id long, target_uri string, payload binary")
    records = warc.plan_revisits(captures).withColumns({"record_id": F.concat(F.lit("urn:"), "id"), "refers_to": F.concat(F.lit("urn:"), "refers_to")})
    path = tempfile.mkdtemp(prefix="reviewlens-warc-")
    warc.write_archives(warc.chunked(records, 1000), path)
    chunks = collections.defaultdict(dict)
    for r in spark.read.format("warc").option("chunkBytes", "700").load(path).collect():
        chunks[r.record_id][r.chunk] = r
    assert {k: v[0].refers_to for k, v in chunks.items() if v[0].record_type == "revisit"} == {"urn:1": "urn:2", "urn:3": "urn:5"}
    for i in (2, 4, 5):
        rows = [chunks[f"urn:{i}"][k] for k in range(len(chunks[f"urn:{i}"]))]
        payload = b"".join(bytes(r.data) for r in rows)
        assert payload == pages[i - 1][2] and rows[-1].digest == rows[0].payload_digest and rows[-1].is_last
        assert max(len(r.data) for r in rows) <= 700


def test_standard_archives_are_read(spark):
    """Records as crawlers write them: without lengths or digests, and others than responses. Made up for the test."""
    def record(kind, block, *fields):
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", *fields,
                            f"Content-Length: {len(block)}", "", block, "", ""]).encode()

    folder = tempfile.mkdtemp(prefix="reviewlens-warc-")
    records = [record("warcinfo", "software: made up\r\n", "Content-Type: application/warc-fields"),
               record("request", "GET / HTTP/1.1\r\nHost: a\r\n\r\n", "Content-Type: application/http; msgtype=request"),
               record("response", "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>", "Content-Type: application/http; msgtype=response"),
               record("revisit", "HTTP/1.1 200 OK\r\n\r\n", "Content-Type: application/http; msgtype=response"),
               record("metadata", "", "Content-Type: text/plain")]
    with open(f"{folder}/crawl.warc.gz", "wb") as out:
        out.write(b"".join(map(gzip.compress, records)))
    got = {r.record_id: (r.record_type, bytes(r.data), r.payload_bytes) for r in warc.read_archives(spark, folder).collect()}
    assert got == {"urn:warcinfo": ("warcinfo", b"software: made up\r\n", 19),
                   "urn:request": ("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", 27),
                   "urn:response": ("response", b"<p>hello</p>", 12), "urn:revisit": ("revisit", b"", None),
                   "urn:metadata": ("metadata", b"", 0)}


def test_edited_copies_of_test_items_are_found(spark):
    item = " ".join(f"{w} {w}{k}" for k, w in enumerate(VOCABULARY))
    words = item.split()
    edited = [w if k % 6 else "changed" for k, w in enumerate(words)]
    texts = [item.upper(), "before " + " ".join(edited) + " after", " ".join(words[:8]), "river stone", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.with_leaks(docs, items).collect()}
    assert found == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: []}
    assert {len(r.leaks) for r in decontamination.with_leaks(docs, items.limit(0)).collect()} == {0}


@pytest.mark.parametrize("copies", [4, 100])
@pytest.mark.parametrize("with_full_copy", [False, True])
@pytest.mark.parametrize("others", [0, 5])
def test_edited_copies_are_found_however_many_there_are(spark, copies, with_full_copy, others):
    # Made-up edits: every 5th word is replaced. Other texts hold a few of the words that stay, but no copy.
    item = [f"{w}{k}" for k, w in enumerate(VOCABULARY + VOCABULARY)]
    edited = [w if k % 5 else f"changed{k}" for k, w in enumerate(item)]
    parts = [" ".join(item[k:k + 4]) + " and nothing else" for k in range(len(item) - 4)] * others
    texts = [" ".join(edited)] * copies + [" ".join(item)] * with_full_copy
    docs = spark.createDataFrame(list(enumerate(texts + parts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    leaks = decontamination.with_leaks(docs, items).where(F.size("leaks") > 0).collect()
    assert sorted(r.doc_id for r in leaks) == list(range(len(texts)))


def test_words_of_ascii_and_other_texts_are_split_alike():
    text = "".join(map(chr, range(128))) + " One_two, 3-four\x1cFIVE\x00six"
    assert decontamination.lower_words(text) == re.findall(r"\w+", text.lower())
    assert decontamination.lower_words(text + " é") == [*decontamination.lower_words(text), "é"]
    assert decontamination.lower_words(None) == []


def test_base_spans_match_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@@b.c x.y@z.co_q@w.de", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "4111 1111 1111 1111-1 4111-1111-1111-1111",
             "+1 (988) 555-2485) +12 é@é 😀 x@y.zz", "", None, "1" * 3000, "a" * 20000 + "@b.c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in private_data.find_private_data(docs).collect():
        text = texts[r.doc_id] or ""
        want = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if len(text) < 9999 else [(0, 20004)]
        assert [(s.start, s.end) for s in r.base if s.kind == "email"] == want
        assert all(text[s.start:s.end] == s.value for s in r.spans)


def test_masks_replace_spans(spark):
    docs = spark.createDataFrame([(1, "write to x@y.zz or 1.2.3.4 now"), (2, "nothing")], "doc_id long, text string")
    found = private_data.find_private_data(docs.withColumn("whole", F.col("text")))
    masked = {r.doc_id: r.m for r in found.select("doc_id", private_data.mask(F.col("whole"), F.col("spans")).alias("m")).collect()}
    assert masked == {1: "write to [EMAIL] or [IP] now", 2: "nothing"}


def test_statistics_and_rules(spark):
    good, bad = "a b c d e f g " * 1 + " ".join(f"w{k}" for k in range(60)), " ".join(f"W{k}!!" for k in range(60))
    rows = [(k, bad if k % 3 == 0 else good) for k in range(90)] + [(90, None), (91, "x y z x y z\nq\nq")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 60").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    got = {r.doc_id: r for r in quality.judge_documents(docs, labels).collect()}
    assert all(got[k].kept == (k % 3 != 0) for k in range(90))
    assert (got[91].n_words, got[91].n_repeat_words, got[91].n_dup_lines) == (8, 6, 1)
    assert got[90].n_words == 0 and got[90].base_failed
    assert all(r.kept for r in quality.judge_documents(docs, labels.limit(0)).collect() if not r.base_failed)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "b", "c", None]), "w " * rng.randrange(1, 40)) for k in range(600)] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_documents(docs, bucket_docs=50).collect()
    total = sum(r["size"] for r in got)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6
    for source, (target, size) in targets.items():
        assert target <= 2 * size and abs(sum(r.taken for r in got if r.source == source) - target) <= 20
    firsts = [r.positions[0] for r in got if r.positions]
    assert firsts == sorted(firsts)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_documents(docs.repartition(7), bucket_docs=50).collect()))
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_it():
    tree = extraction.train_tree(extraction.labelled_blocks())
    page = ("<title>T</title><script>var a='</p>'</script><nav><a>Home</a></nav><div class=ad>Buy now, it is cheap and good</div>"
            "<article><h1>A &amp; B</h1><p>One<br>two\n three<p>Four.</article><footer>&copy; all of it belongs to us</footer><p")
    assert extraction.main_text(page, tree) == "A & B\n\nOne two three\n\nFour."
    assert extraction.main_text(None, tree) == extraction.main_text("", tree) == ""


@pytest.mark.parametrize("name", ["class=has-sidebar", "id=right-sidebar", "class='page widget-area'"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_names_of_the_page_layout_hide_no_article(name, element):
    tree = extraction.train_tree(extraction.labelled_blocks())
    long = "The ferry to the island was late again, so the whole class had to wait in the rain for an hour."
    noise = "Write to us and tell us what you think about the story that you have just read"
    page = (f"<div {name}><{element}><p>{long}</p><p>{long}</p></{element}><div class=sidebar>{noise}</div>"
            f"<div class=comments-area><article>{noise}</article></div></div>")
    page = page if element == "article" else page.replace("<article>", "").replace("</article>", "")
    assert extraction.main_text(page, tree) == f"{long}\n\n{long}"


def test_a_menu_named_after_the_main_part_is_no_article():
    tree = extraction.train_tree(extraction.labelled_blocks())
    long = "The ferry to the island was late again, so the whole class had to wait in the rain for an hour."
    menu = "<div class=main-menu><div><a>Home</a></div><div><a>World news</a></div></div>"
    assert extraction.main_text(f"{menu}<article><p>{long}</p><p>{long}</p></article>", tree) == f"{long}\n\n{long}"


def test_languages_of_held_out_and_mixed_texts(spark):
    words = {"x": ["bada", "gado", "dagab"], "y": ["milin", "nilim", "limni"]}
    rng = random.Random(2)
    rows = [(" ".join(rng.choices(words[k], k=80)), k) for k in "xy" for _ in range(20)] + [("", None), (None, "x")]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = " ".join(rng.choices(words["x"], k=150) + rng.choices(words["y"], k=50))
    test = spark.createDataFrame([(1, "GADO bada 12"), (2, mixed), (3, "123 !"), (4, None)], "id long, text string")
    got = {r.id: [(x.lang, round(x.share, 1)) for x in r.languages] for r in language.with_languages(test, model).collect()}
    assert got[1] == [("x", 1.0)] and [k for k, _ in got[2]] == ["x", "y"] and got[3] == got[4] == []


def test_a_relative_of_the_main_language_hides_no_second_language():
    rng = random.Random(4)
    letters = {"main": "abcdefgh", "own": "ijklmnop", "second": "qrstuvwx"}
    words = {k: ["".join(rng.choices(x, k=5)) for _ in range(60)] for k, x in letters.items()}

    def text(n, **parts):
        return " ".join(rng.choice(words[k]) for k in rng.choices(list(parts), parts.values(), k=n))

    texts = [text(4000, main=1), text(4000, main=85, own=15), text(4000, second=1)]
    table = np.stack([language.trigram_counts(x) + 0.5 for x in texts], axis=1)
    model = language.LanguageModel(["main", "relative", "second"], table / table.sum(axis=0), 8.0)
    assert list(model.proportions(text(300, main=90, second=10))) == ["main", "second"]
    assert list(model.proportions(text(300, main=1))) == ["main"]


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "some words", "und")]


def test_letters_beyond_the_basic_plane_count():
    for word in ("\U0001e900\U0001e901\U0001e902", "\U000104b0\U000104b1", "\U00010400", "\U00020000"):  # Adlam, Osage, Deseret, Han
        assert language.trigram_counts(word).sum() == len(word)
    for text in ("\U0001f600 12", "\U0001f3f4\U000e0067\U000e007f", "\U000f0001\U00100001"):  # a face, a flag's tags, private use
        assert language.trigram_counts(text).sum() == 0


def test_quotes_lead_to_the_messages_they_repeat(spark):
    # A made-up exchange.
    rows = [(1, 0, "Shall we meet?\nAt noon?"), (1, 1, "On Monday A wrote:\n> Shall we meet?\n> At noon?\nYes."),
            (1, 2, "> > At noon?\n> Yes.\n\nGood."), (1, 3, "Other matter"), (1, 4, ">Shall we   meet?\nNo"), (2, 0, None), (None, 1, "> Yes.")]
    table = spark.createDataFrame(rows, "thread long, position long, text string")
    got = {(r.thread, r.position): (r.reply_to, r.root, r.level, r.text) for r in quotations.link_replies(table).collect()}
    assert got == {(1, 0): (None, 0, 0, "Shall we meet?\nAt noon?"), (1, 1): (0, 0, 1, "Yes."), (1, 2): (1, 0, 2, "Good."),
                   (1, 3): (None, 3, 0, "Other matter"), (1, 4): (0, 0, 1, "No"), (2, 0): (None, 0, 0, ""), (None, 1): (None, 1, 0, "")}


def test_fingerprint_of_a_single_shingle_is_its_hash():
    import xxhash
    assert simhash.text_fingerprint("One  TWO\tthree", 3) == xxhash.xxh64_intdigest(b"one two three", 42)
    assert simhash.text_fingerprint(None, 3) == simhash.text_fingerprint(" ", 3) == 0
