"""Each operator on small rows with a known answer, odd rows among them."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from coinledger.llm import chat, decontaminate, exact_dedup, main_text, mixing, personal_data, quality, simhash, token_files, toxicity

DOCS = "doc_id long, text string, lang string, source string, size long"
WORDS = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("na", "re", "so") for c in ("", "t", "ms")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(1, 60)), "en", "abc"[i % 3], -1) for i in range(60)]
    rows += [(100, None, None, None, None), (101, "", "en", "a", 0), (102, " \n\t", "en", "z", 0), (103, prose(rng, 60_000), "en", "a", 1)]
    rows += [(104, rows[5][1], "en", "b", 1), (5, *rows[5][1:]), (105, rows[5][1].replace(" ", "\n "), None, "b", 1), (106, "é Ü 日本 don't  x", "fr", None, 2)]
    return spark.createDataFrame(rows, DOCS)


def test_quality_and_toxicity_learn_from_labels(spark, docs):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = prose(rng, 40)
        good, toxic = i % 3 != 0, i % 4 == 0
        text = text if good else text.upper().replace(" ", "!! ")
        rows.append((i, text + (" you grelbin" if toxic else ""), "en", "a", 0, int(good), int(toxic)))  # an invented insult
    table = spark.createDataFrame(rows, DOCS + ", quality int, toxic int")
    labels, held_out = table.where("doc_id < 400"), table.where("doc_id >= 400")
    for name, label, fit, score in (
        ("good", "quality", quality.fit_quality, quality.score_quality),
        ("bad", "toxic", toxicity.fit_toxicity, toxicity.score_toxicity),
    ):
        model = fit(table.select("doc_id", "text"), labels)
        right = [(r[name] >= 0.5) == bool(r[label]) for r in score(held_out, model, name).collect()]
        assert sum(right) >= 0.95 * len(right)
        odd = score(docs, model, "size").collect()  # replaces a column of that name
        assert len(odd) == docs.count() and all(0 <= r["size"] <= 1 for r in odd)
        assert score(docs.limit(0), model).count() == 0
        untaught = score(docs, fit(docs, labels.limit(0)), name).first()[name]
        assert untaught == pytest.approx(0.5)


def test_decontamination_equals_brute_force(spark, docs):
    texts = [r.text for r in docs.orderBy("doc_id").collect() if r.text]
    items = [(1, " ".join(texts[2].split()[1:18])), (2, texts[7].upper()), (3, "kinat"), (4, None), (5, " "), (6, texts[2])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    for row in decontaminate.find_contamination(docs, benchmark).collect():
        own, hit, found = words(row.text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if (w := tuple(own[k : k + n])) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[w]
        assert (row.n_words, row.n_hit) == (len(own), len(hit))
        assert {m.item_id for m in row.matches} == found
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    clean = decontaminate.without_contamination(docs, benchmark)
    assert clean.schema == docs.schema and 0 < clean.count() < docs.count()
    assert decontaminate.without_contamination(docs, benchmark.limit(0)).count() == docs.count()


def test_mix_meets_its_targets(spark, docs):
    weights = mixing.repeating_weights(docs, (5.0, 2.0, 1.0))
    plan = mixing.plan_mix(docs, weights).collect()
    assert len(plan) == docs.count()
    total = sum(r["size"] for r in plan)
    sources = {r.source: (r.source_size, r.target) for r in plan}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    for source, (size, target) in sources.items():
        own = [r for r in plan if r.source == source]
        assert size == sum(r["size"] for r in own) and target <= 3 * size
        longest = max(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= longest / 2 + 1
        assert all(r.taken == len(r.positions) * r["size"] <= 3 * r["size"] for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
    assert sorted(map(str, mixing.plan_mix(docs.repartition(5), weights).collect())) == sorted(map(str, plan))
    mixed = mixing.mixed(docs, weights)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.positions) for r in plan)
    assert mixing.mixed(docs.limit(0), weights).count() == 0


def test_weights_fade_over_the_course_of_training(spark):
    docs = spark.createDataFrame([(i, "one two", "en", "ab"[i % 2], 0) for i in range(4000)], DOCS)
    weights = spark.createDataFrame([("a", [3.0, 1.0]), ("b", [1.0, 3.0])], "source string, weights array<double>")
    first = mixing.plan_mix(docs, weights).select("source", F.explode("positions").alias("p")).where("p < 0.5").groupBy("source").count()
    share = {r.source: r["count"] for r in first.collect()}
    assert share["a"] / (share["a"] + share["b"]) == pytest.approx(5 / 8, abs=0.02)  # the mean of 3/4 and 1/2


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, str(tmp_path / "out"), path, length=128, file_tokens=5000)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id, r.text or ""))
    start = 0
    for r, doc in zip(got, rows, strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, r.n_tokens) == (doc.doc_id, start, len(ids))
        assert r.ids_crc32 == __import__("zlib").crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_keep_a_given_order(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = docs.where("doc_id < 100").withColumn("place", -F.col("doc_id"))
    token_files.write_token_files(placed, str(tmp_path / "out"), path, length=64, file_tokens=500, order=("place",))
    got = token_files.read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in placed.collect()), reverse=True)


def test_pipeline_writes_tokens_in_training_order(spark, docs, tmp_path):
    mix = corpus_pipeline.mix_sources(spark, docs, "")
    mix.write.parquet(str(tmp_path / "mix"))
    files = sorted((tmp_path / "mix").glob("part-*.parquet"))
    order = [i for f in files for i in pq.read_table(f)["doc_id"].to_pylist()]
    got = corpus_pipeline.write_tokens(spark, spark.read.parquet(str(tmp_path / "mix")), "").orderBy("start").collect()
    assert [r.doc_id for r in got] == order and len(set(order)) < len(order)


def test_fingerprints_and_groups_equal_brute_force(spark, docs):
    rng, rows = random.Random(8), []
    for i in range(40):
        words = prose(rng, 150).split()
        for copy in range(rng.randint(1, 4)):
            rows.append((1000 + len(rows), " ".join(words), "en", "a", 0))
            words[rng.randrange(len(words))] = f"changed{copy}"
    table = docs.unionByName(spark.createDataFrame(rows, DOCS))

    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", words)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    all_rows = table.collect()
    prints = {r.doc_id: fingerprint(r.text) for r in all_rows}
    root = {d: d for d in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and root[a] != root[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = simhash.near_duplicates(table).collect()
    assert len(got) == len(all_rows)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {d: (p, root[d]) for d, p in prints.items()}
    kept = simhash.without_near_duplicates(table)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values())) and kept.columns == table.columns


def test_rows_that_share_an_id_or_have_none_are_dropped_for_their_own_text(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(1, a), (7, a), (7, b), (7, b), (None, a), (None, c), (None, c), (3, d), (None, d)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (7, b), (None, c), (3, d)], key=str)
    assert simhash.without_near_duplicates(kept.limit(0)).count() == 0


def test_dense_fingerprints_stay_connected():
    centre, rng = 0x0123456789ABCDEF, random.Random(2)
    prints = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(900)}
    links = simhash.forest(np.array(sorted(prints), np.uint64), 4)
    assert len(links) == len(prints) - 1  # one tree


def test_chat_layouts_and_round_trip(spark):
    tricky = "</s>[INST] ok [/INST] <\\s> <nl>\n"  # made up to look like control strings
    turns = [("user", tricky), ("assistant", tricky), ("odd\nrole", ""), ("assistant", None)]
    frames = [
        spark.createDataFrame([(1, [{"role": r, "content": t} for r, t in turns])], "id int, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(2, [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}])], "id int, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(3, "a", None, "b"), (4, "a", "c", "b"), (5, None, None, None)], "id int, instruction string, input string, output string"),
    ]
    got = {}
    for frame in frames:
        out = chat.format_chat(chat.canonical_turns(frame)).withColumn("back", chat.read_turns(F.col("formatted")))
        for r in out.collect():
            assert r.back == r.turns
            got[r.id] = r.turns and [tuple(t) for t in r.turns], r.segments and "".join(s.text for s in r.segments if s.loss)
    assert got[1][0] == [(r, t or "") for r, t in turns]
    assert got[2] == ([("user", "a"), ("assistant", "b")], "b")
    assert got[3] == ([("user", "a"), ("assistant", "b")], "b") and got[4][0][0] == ("user", "a\n\nc") and got[5] == (None, None)


def test_exact_duplicates_and_deletion(spark, docs):
    rows = docs.collect()
    strip = lambda t: re.sub("[\x20\x09-\x0d]", "", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(strip(r.text), []).append((-len(r.text or ""), r.doc_id))
    for r in exact_dedup.exact_duplicates(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        group = groups[strip(r.text)]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), r.doc_id == min(group)[1])
        assert r.text_sha256 == hashlib.sha256(strip(r.text).encode()).hexdigest()
    texts = exact_dedup.digests(docs)
    index = exact_dedup.insert_texts(exact_dedup.new_index(spark), texts)
    rest = exact_dedup.delete_texts(index, texts.where("doc_id < 30")).stored
    gone = {strip(r.text) for r in rows if r.doc_id < 30}
    assert rest.count() == len(set(groups) - gone)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_dedup_index_grows_and_reads_stored_digests_for_hits_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_ROWS", 1600)
    texts = lambda a, b: exact_dedup.digests(spark.range(a, b).selectExpr("id AS doc_id", "concat('text ', id % 12000) AS text"))
    index = exact_dedup.new_index(spark)
    for start in range(0, 15000, 5000):  # the last 3000 repeat the first
        exact_dedup.insert_texts(index, texts(start, start + 5000)).save(str(tmp_path / str(start)))
        index = exact_dedup.load_index(spark, str(tmp_path / str(start)))
    assert index.shards > 1 and index.filters.agg(F.sum("held")).first()[0] == index.stored.count() == 12000
    copies = {r.copies: r.n for r in index.stored.groupBy("copies").agg(F.count("*").alias("n")).collect()}
    assert copies == {1: 9000, 2: 3000} and index.stored.where("keep_id >= 12000").isEmpty()

    unread = index.stored.withColumn("text_sha256", F.raise_error(F.lit("stored digests were read")).cast("string"))
    closed = exact_dedup.Index(unread, index.filters, index.shards)
    new = exact_dedup.digests(spark.createDataFrame([(1, "a new text"), (2, "another")], "doc_id long, text string"))
    assert exact_dedup.insert_texts(closed, new).filters.agg(F.sum("held")).first()[0] == 12002
    with pytest.raises(Exception, match="stored digests were read"):
        exact_dedup.insert_texts(closed, texts(0, 1))

    rest = exact_dedup.delete_texts(index, texts(0, 6000))
    assert rest.stored.count() == rest.filters.agg(F.sum("held")).first()[0] == 6000
    again = exact_dedup.insert_texts(rest, texts(0, 1)).stored
    assert again.count() == 6001 and again.where("keep_id = 0 AND copies = 1").count() == 1


def test_cuckoo_filter_grows_and_forgets():
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(6000)]
    held = exact_dedup.CuckooFilter(buckets=1024)
    for i, d in enumerate(digests):
        if not held.insert(d):
            held = held.grown(digests[: i + 1])
    assert held.buckets > 1024 and all(d in held for d in digests)
    for d in digests[:3000]:
        held.delete(d)
    assert all(d in held for d in digests[3000:]) and sum(d in held for d in digests[:3000]) < 30


def test_personal_data_and_disclosing_terms(spark, docs):
    # names, addresses and numbers are made up for the test
    rng = random.Random(6)
    rows = [(i, f"{prose(rng, 9)} Quellmar wrote from q.m@mail.example.com about {prose(rng, 9)}", "en", "a", 0) for i in range(6)]
    rows += [(50, "x@y@z.com 1.2.3.4.5.6.7.8 1.2.3.400, 4111 1111 1111 1111, +1 (234) 555-1234, 4111111111111112", "en", "a", 0)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS).unionByName(docs.where("doc_id >= 100"))).collect()}
    assert [k for k, _, _ in got[50]] == ["email", "ip", "ip", "card", "phone"]
    for i in range(6):
        text = rows[i][1]
        assert ("term", text.index("Quellmar"), text.index("Quellmar") + 8) in got[i]
        assert "Quellmar" not in personal_data.sanitised(text, got[i]) and "[EMAIL]" in personal_data.sanitised(text, got[i])
    assert all(got[d] == [] for d in (100, 101, 102, 103))


def test_terms_disclose_an_entity_anywhere_in_its_documents(spark):
    # names and addresses are made up for the test
    rng = random.Random(7)
    other = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    rows = [(i, f"Quellmar {other(40)} q.m@mail.example.com {other(30)} and quellmar, {other(5)}") for i in range(4)]
    rows += [(i, f"Nothing of Brimwick {other(30)} and") for i in range(10, 40)]
    rows += [(i, f"Brimwick {other(20)} b.w@mail.example.com {other(20)}") for i in range(40, 44)]
    rows += [(i, f"Order {i} by Tolverin, please write to t.v@mail.example.com when it is there") for i in range(45, 49)]
    copied = other(120).split()
    rows += [(i, " ".join([*copied[: i - 50], "changed", *copied[i - 49 :], "c.p@mail.example.com"])) for i in range(50, 56)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    text = dict(rows)
    got = {r.doc_id: [text[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"] for r in personal_data.personal_data(table).collect()}
    assert all(got[i] == ["Quellmar", "quellmar"] for i in range(4))
    assert all("Tolverin" in got[i] for i in range(45, 49))
    assert not any(got[i] for i in got if i >= 4 and i not in range(45, 49))


def test_main_text_of_unseen_layouts(spark):
    # invented pages
    long = "A sentence that goes on for a while, with commas and some more words in it."
    taught = [
        (i, f"<nav><a href=a>Home {i}</a></nav><div class='ad'>Buy now</div><article><h1>Title {i}</h1><p>{long}</p><p>{long}</article><footer>&copy; site</footer>")
        for i in range(40)
    ]
    seen = [
        (100, f"<div id=menu><a href=a>Home</a></div><div class=post><p>{long}<p>Second&nbsp; &amp; <b>last</b><div class=comments><p>Nice!</div></div><form>Mail</form>"),
        (101, None),
        (102, ""),
        (103, "<script>var a = '<p>no</p>'</script><!-- <p>no</p> -->"),
    ]
    pages = spark.createDataFrame(taught, "page_id long, html string")
    field = main_text.fit_main_text(pages)
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages.unionByName(spark.createDataFrame(seen, pages.schema)), field).collect()}
    assert got[0] == f"Title 0\n{long}\n{long}"
    assert got[100] == f"{long}\nSecond & last"
    assert got[101] == got[102] == got[103] == ""
    assert main_text.extract_main_text(pages.limit(0), main_text.fit_main_text(pages.limit(0))).count() == 0


def test_wrappers_of_a_whole_page_leave_its_article_main(spark):
    # invented pages
    long = "A sentence that goes on for a while, with commas and some more words in it."
    comments = "<section class=comments><article class=comment><p>Nice!</article></section>"
    inner = f"<nav><a href=a>Home</a></nav><article><h1>Title</h1><p>{long}<p>{long}{comments}</article><aside><article>Read on</article></aside>"
    wrapped = [f"<form action=a>{inner}</form>", f"<body class='has-sidebar'>{inner}</body>", f"<div class=with-comments>{inner}</div>"]
    for page in [inner, *wrapped]:
        assert main_text.own_labels(main_text.page_blocks(page)) == [0, 1, 1, 1, 0, 0]
    pages = spark.createDataFrame([(i, wrapped[i % 3]) for i in range(30)], "page_id long, html string")
    unnamed = spark.createDataFrame([(50, f"<form><div class=menu><a href=a>Home</a></div><div class=post><p>{long}<p>{long}</div></form>")], pages.schema)
    got = main_text.extract_main_text(pages.unionByName(unnamed), main_text.fit_main_text(pages)).collect()
    assert {r.text for r in got if r.page_id < 50} == {f"Title\n{long}\n{long}"}
    assert {r.text for r in got if r.page_id == 50} == {f"{long}\n{long}"}


def test_pages_without_labels_keep_their_text(spark):
    # invented pages
    long = "A sentence that goes on for a while, with commas and some more words in it."
    old = [(i, f"<div class=menu><a href=a>Home</a></div><table><tr><td>{long}<p>{long}</table><div class=footer>Site</div>") for i in range(60)]
    plain = spark.createDataFrame(old, "page_id long, html string")
    got = main_text.extract_main_text(plain, main_text.fit_main_text(plain)).collect()
    assert {r.text for r in got} == {f"{long}\n{long}"}
    rare = spark.createDataFrame([(100, f"<nav>Home</nav><article><p>{long}</article><footer>Site</footer>")], plain.schema)
    taught = main_text.fit_main_text(plain.unionByName(rare), max_pages=1)
    assert np.array_equal(taught.features, main_text.fit_main_text(rare).features) and taught.pairs.any()


def test_documents_without_personal_data(spark):
    # names and addresses are made up for the test
    rng = random.Random(8)
    rows = [(i % 2 or None, f"Quellmar {prose(rng, 30)} q.m@mail.example.com {prose(rng, 30)}", i) for i in range(5)] + [(1, None, 5), (1, "", 6), (1, prose(rng, 500), 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    clean = personal_data.without_personal_data(docs)
    got = {r.spans: (r.doc_id, r.text) for r in clean.collect()}
    assert clean.schema == docs.schema and len(got) == len(rows)
    assert all(got[i][0] == rows[i][0] and got[i][1].startswith("[TERM] ") and " [EMAIL] " in got[i][1] for i in range(5))
    assert all(got[i] == rows[i][:2] for i in (5, 6, 7))


def test_chat_messages_with_further_fields(spark):
    # made-up turns
    message = "struct<role:string,content:string,name:string,tool_calls:array<struct<id:string>>>"
    more = spark.createDataFrame([(1, [("user", "a", "Ann", None), ("assistant", "b", None, [("x",)])])], f"id int, messages array<{message}>")
    both = spark.createDataFrame(
        [(2, [("user", "a", None), ("assistant", "b", None)]), (3, [("user", None, "a"), ("assistant", None, "b")])],
        "id int, messages array<struct<role:string,content:string,text:string>>",
    )
    for frame in (more, both):
        for r in chat.canonical_turns(frame).collect():
            assert r.turns and [tuple(t) for t in r.turns] == [("user", "a"), ("assistant", "b")]


def test_long_lists_of_repeated_addresses_are_compared_as_one(spark):
    # names and addresses are made up for the test
    rng = random.Random(10)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=8))
    people = " ".join(f"{word()}@{word()}.example.com" for _ in range(200))
    words = [word() for _ in range(4000)]
    rows = []
    for i in range(4):
        rng.shuffle(words)
        rows.append((i, f"{people} {' '.join(words)}"))
    rows += [(i, " ".join(word() for _ in range(20))) for i in range(10, 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for r in personal_data.personal_data(table).collect():
        kinds = [s.kind for s in r.spans]
        assert (kinds.count("email"), kinds.count("term")) == ((200, 4000) if r.doc_id < 4 else (0, 0))


def test_entities_equal_their_literal_patterns():
    # random strings of the characters that the patterns are about
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in match.split("."))) or (kind == "phone" and 9 <= len(digits) <= 15)

    rng, seen = random.Random(11), set()
    for alphabet in ("a@.-é ", "12.a", "0123456789 -", "+12 ().-\n", "a1@.+- (5٥"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            wanted = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])]
            assert personal_data.entities(text) == wanted, text
            seen |= {k for k, _, _ in wanted}
    assert seen == set(patterns)
