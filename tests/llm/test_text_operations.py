"""Small built tables, with odd rows, against plain Python versions of the same results."""

import pickle
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriberlens.llm import (
    decontamination,
    html_extraction,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    token_store,
    toxicity,
)
from subscriberlens.llm.bm25 import ItemIndex
from subscriberlens.llm.common import stored
from subscriberlens.llm.huffman import code_lengths, codebook, pack, unpack
from subscriberlens.llm.packing_plan import plan
from subscriberlens.llm.shingles import FINGERPRINT_SETS, fingerprints, most_shared
from subscriberlens.llm.tokenization import WordEncoder, read_vocabulary, tokenizer_file

SCHEMA = "doc_id long, text string, root string"
ODD = [(1, None, "a"), (2, "", "b"), (3, " \n\t", None), (4, "One", "a"), (5, "One", "a")]


def table(spark, rows):
    """Documents with an extra column whose name the operations use themselves."""
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice("river stone light paper window garden morning letter music bread".split())
                    + rng.choice(["", "s", "ed", "ing", "ly"]) for _ in range(n))


def test_huffman_codes_round_trip_within_the_limit():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 700):
        lengths = code_lengths(rng.geometric(0.01, n) ** 3, 12)
        assert lengths.max() <= 12 and sum(2.0 ** -lengths.astype(float)) <= 1
        ids = np.arange(n) * 7
        code = codebook(ids, lengths)
        for size in (1, 127, 128, 129, 4000):
            wanted = rng.choice(ids, size).astype(np.uint32)
            packed, checkpoints = pack(wanted, code)
            assert (unpack(packed, checkpoints, size, code) == wanted).all()


def test_token_store_returns_ids_in_document_order(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(1)
    rows = [*ODD, *[(i, prose(rng, i), None) for i in range(6, 60)], (99, "A  b\n<|endoftext|> é́ it's", None)]
    vocabulary = read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    path = str(tmp_path / "store")
    token_store.write_store(stored(token_store.tokenize(table(spark, rows[::-1]), vocabulary, 1), "ids"), path, block_tokens=200)
    found = token_store.read_store(spark, path).orderBy("doc_id").collect()
    plain, start = tokenizers.Tokenizer.from_str(vocabulary), 0
    for (doc_id, text, _), row in zip(rows, found, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_packing_places_every_piece_without_gaps(spark):
    rng = random.Random(2)
    rows = [*ODD, *[(i, prose(rng, rng.randint(1, 200)), None) for i in range(6, 80)]]
    vocabulary = read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    found = packing.pack_documents(table(spark, rows), vocabulary, capacity=64).toPandas()
    assert set(found["doc_id"]) == {row[0] for row in rows}
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 64
    for _, pieces in found.sort_values("piece").groupby("doc_id"):
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and (pieces["length"][1:] == 64).all()
    assert (found["ids"].map(zlib.crc32) == found["ids_crc32"]).all()
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 64) * 1.05


@pytest.mark.parametrize(("name", "spaces_dropped"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_words_are_encoded_like_the_whole_text(name, spaces_dropped):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = read_vocabulary(tokenizer_file(name))
    encoder, plain = WordEncoder(vocabulary, spaces_dropped), tokenizers.Tokenizer.from_str(vocabulary)
    # Made up: pieces that meet in every order, so that each kind of white space stands beside each kind of word.
    pieces = ["", " ", "\n", "\t", "\r\n", "\u00a0", "Word", "word", "ÉTÉ", "e\u0301", "ΟΔΟΣ", "don't", "it's.", "'s", "end!?", "1999,", "(a)", "x²;",
              "--", "—,", "漢字.", "İ", "a\u0338", "<|endoftext|>"]
    texts = [a + gap + b + c for a in pieces for b in pieces for c in ("", " ", "\n", "\n\nnext one") for gap in ("", " ", "\n", "  ")]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_learnt_once_whatever_stands_around_it():
    encoder = WordEncoder(read_vocabulary(tokenizer_file("byte_bpe_50k.json")), False)
    assert encoder.words("one two\nthree two") == [" one", "two", "\nthree", "two"]
    assert {encoder._stem(word) for word in ("two", "two.", "two?!", 'two")')} == {"two"}


def test_packing_plan_uses_each_piece_once():
    histogram = np.bincount(np.random.default_rng(3).integers(1, 101, 5000), minlength=101)
    rows = plan(histogram)
    packed = np.bincount(rows[:, 0], rows[:, 2] * rows[:, 3], 101)
    assert (packed == histogram).all()
    assert (rows[:, 4] + rows[:, 3]).max() <= 1.01 * (histogram * np.arange(101)).sum() / 100


def test_fingerprints_never_rule_out_shared_shingles():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 63, 3000, np.uint64)
    hashes[1::2] = hashes[::2] ^ np.uint64(1 << 40)  # distinct shingles with equal fingerprints
    for size in (1, 40, 700, FINGERPRINT_SETS):
        one, other = (rng.choice(hashes, size, replace=False) for _ in range(2))
        shared = len(np.intersect1d(one, other))
        assert shared <= most_shared(fingerprints(one), size, fingerprints(other)) <= size
    assert not len(fingerprints(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(4), [*ODD, (6, "ONE", None)]
    for family in range(12):
        words = prose(rng, rng.randint(3, 120)).split()
        for copy in range(8):
            edited = [prose(rng, 1) if rng.random() < 0.02 * (copy % 4) else word for word in words]
            rows.append((100 * (family + 1) + copy, " ".join(edited), None))
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    root = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[x]] == root[x] for x in root):
            break
    found = near_duplicates.find_groups(table(spark, rows)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {x: (len(sets[x]), root[x]) for x in sets}
    kept = near_duplicates.keep_one_of_each_group(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "root"] and {row.doc_id for row in kept.collect()} == set(root.values())


def test_near_duplicates_read_texts_once_for_their_shingle_sets(spark, monkeypatch):
    reads, shingle_sets = [], near_duplicates.shingle_sets
    monkeypatch.setattr(near_duplicates, "shingle_sets", lambda *given: reads.append(1) or shingle_sets(*given))
    text = prose(random.Random(5), 100)
    rows = [(1, text, None), (2, text + " more", None), (3, "some other words altogether", None)]
    assert {row.doc_id: row.component_id for row in near_duplicates.find_groups(table(spark, rows)).collect()} == {1: 1, 2: 1, 3: 3}
    assert len(reads) == 1


def test_line_dedup_removes_later_and_slightly_edited_lines(spark):
    line = "The quick brown fox jumps over the lazy dog today"
    rows = [*ODD, (10, f"{line}\nshort\nunique words that nobody else has written down", None), (11, f"a\n{line}\nshort", "x"),
            (12, line.replace("quick", "quack"), None), (13, line.replace("quick", "slow"), None), (14, line[:20] + line[21:], None)]
    found = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.deduplicate_lines(table(spark, rows)).collect()}
    wanted = {doc_id: (text, 0) for doc_id, text, _ in rows}
    assert found == wanted | {11: ("a\nshort", 1), 12: ("", 1), 14: ("", 1)}
    assert {x.doc_id for x in line_dedup.drop_repeated_lines(table(spark, rows)).collect()} == set(wanted) - {12, 14}


def test_short_lines_go_where_many_documents_share_them(spark):
    rows = [(i, f"}}\n\n All rights reserved.\n{'rare' if i < 9 else 'other'}", None) for i in range(12)]
    found = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.deduplicate_lines(table(spark, rows)).collect()}
    assert found == {0: (rows[0][1], 0)} | {i: (f"}}\n\n{'rare' if i < 9 else 'other'}", 1) for i in range(1, 12)}


def test_line_links_equal_brute_force(spark):
    rng = random.Random(7)

    def edited(line, n):
        for _ in range(n):
            at, kind = rng.randrange(len(line)), rng.randrange(3)
            line = line[:at] + rng.choice("xyz") * (kind > 0) + line[at + (kind < 2):]
        return line

    def distance(one, other):
        row = list(range(len(other) + 1))
        for i, x in enumerate(one, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(other, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    texts = set()
    for length in (33, 39, 41, 58, 61, 79, 82, 119, 121, 182):
        line = prose(rng, 60)[:length - 1] + "."
        texts |= {line, *(edited(line, n) for n in (1, 2, 3, 4, 5, 6) for _ in range(2))}
    texts = sorted(x for x in (x.strip(" ") for x in texts) if len(x) >= 32)
    root = {x: x for x in texts}
    for one in texts:
        for other in texts:
            near = abs(len(one) - len(other)) <= 4 and root[one] != root[other]
            if near and distance(one, other) <= min(4, max(1, min(len(one), len(other)) // 20)):
                old, new = root[one], root[other]
                root = {x: new if r == old else r for x, r in root.items()}
    first = {}
    for i, x in enumerate(texts):
        first.setdefault(root[x], i)
    found = line_dedup.deduplicate_lines(table(spark, [(i, x, None) for i, x in enumerate(texts)])).where("n_removed = 0")
    assert {row.doc_id for row in found.collect()} == set(first.values())


def test_numbered_notices_cost_few_comparisons(spark, monkeypatch):
    compared, confirmed = [], line_dedup.confirmed

    def counted(pairs, texts, edits):
        compared.append(pairs.count())
        return confirmed(pairs, texts, edits)

    monkeypatch.setattr(line_dedup, "confirmed", counted)
    numbers = random.Random(9).sample(range(10_000, 100_000), 2_000)
    rows = [(i, f"Notice {number}: the office stays closed on Monday, please come back on any other day.", None)
            for i, number in enumerate(numbers)]
    found = line_dedup.deduplicate_lines(table(spark, rows)).where("n_removed = 0").collect()
    assert [row.doc_id for row in found] == [0]
    assert sum(compared) <= 0.05 * len(rows) * (len(rows) - 1) / 2


def test_lines_with_words_added_in_different_places_cost_few_comparisons(spark, monkeypatch):
    compared, confirmed = [], line_dedup.confirmed

    def counted(pairs, texts, edits):
        compared.append(pairs.count())
        return confirmed(pairs, texts, edits)

    monkeypatch.setattr(line_dedup, "confirmed", counted)
    rng = random.Random(3)
    line = prose(rng, 80)[:350]
    texts = [line[:at] + "".join(rng.sample("bfgjkmpqvwxz", 4)) + line[at:] for at in range(10, 340, 6)]
    found = line_dedup.deduplicate_lines(table(spark, [(i, x, None) for i, x in enumerate(texts)])).where("n_removed = 0")
    assert found.count() == len(texts)
    assert sum(compared) <= 0.1 * len(texts) * (len(texts) - 1) / 2


def test_lines_that_few_others_resemble_need_no_letter_counts(spark, monkeypatch):
    counted, with_cuts = [], line_dedup.with_cuts
    monkeypatch.setattr(line_dedup, "with_cuts", lambda lines, edits: counted.append(lines.count()) or with_cuts(lines, edits))
    rng = random.Random(11)
    lines = [prose(rng, 20) for _ in range(10)]
    rows = [(i, line, None) for i, line in enumerate([*lines, *(f"{line}x" for line in lines)])]
    found = line_dedup.deduplicate_lines(table(spark, rows)).where("n_removed = 0").collect()
    assert {row.doc_id for row in found} == set(range(10)) and counted == [0]


def test_line_dedup_runs_on_its_own_result(spark):
    once = line_dedup.deduplicate_lines(table(spark, [(1, "a\nb", "x"), (2, None, "y")]).withColumn("_removed", F.lit(1))
                                        .withColumn("_doc_id", F.lit(2)))
    again = line_dedup.deduplicate_lines(once)
    assert again.columns == once.columns and {row.text for row in again.collect()} == {"a\nb", None}


def test_broadcasts_hold_plain_values():
    index = ItemIndex([[b"one", b"two"], [b"two", b"three"]])
    sent = pickle.dumps(vars(index))
    assert b"subscriberlens" not in sent
    assert ItemIndex.from_state(pickle.loads(sent)).search({b"one", b"two"}, 0.9)[1] == index.search({b"one", b"two"}, 0.9)[1]


def test_secret_spans_equal_a_plain_scan_and_add_novel_values(spark):
    # All credentials here are made up for the test.
    texts = ["é password: hunter2x", "API-KEY = x; api_key='abc.def/1' token=abc", "AKIA" + "Z9" * 9 + " AKIAZ", "f" * 23, "x" + "0a" * 12,
             "secret=secret=longer", None, "", "authorization bearer: kJ8vQ2xZ7wR4tN6mB1cY5", "authorization bearer: river_stone_river_stone_1"]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    found = {row.doc_id: [tuple(x) for x in row.spans] for row in secrets.find_secrets(table(spark, rows)).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        base = [(m.start(), "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        base += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        base += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [x for x in found[i] if x[1] != "novel"] == sorted(base), text
    assert [x[1] for x in found[8]] == ["novel"]


@pytest.mark.parametrize("form", [
    "GITHUB_TOKEN_CI={}", "SECRET_PROD={}", "client_secret_value: {}", "--password {}", 'password => "{}"',
    "<password>{}</password>", "secret SESSION_IDENTIFIER={}"])
def test_values_behind_longer_names_are_candidates(form):
    value = "kJ8vQ2xZ7wR4tN6mB1cY5"  # made up for the test
    text = form.format(value).encode()
    at = text.index(value.encode())
    assert secrets.candidates(text, secrets.base_spans(text, text.lower())) == [(at, at + len(value))]


def test_novelty_tells_random_values_from_names(spark):
    # Made up for the test.
    random_values = ["kqXvbTzmWpLrYdNsGh", "Zt7-pQ_x4Kw9/mVb2Rf", "hGwqZkPvXjRtMbNcYs=="]
    names = ["en_US_intl_version2", "2024-01-15-10-22-33", "20240115T102233Z", "home/project/source/report", "application_default_settings"]
    rows = [(i, f"Ask for the key or token {value} at the desk.", None) for i, value in enumerate(random_values + names)]
    found = secrets.find_secrets(table(spark, rows)).where("size(spans) > 0").orderBy("doc_id").collect()
    assert [row.doc_id for row in found] == [0, 1, 2]
    assert [(row.spans[0].start, row.spans[0].end) for row in found] == [(25, 25 + len(value)) for value in random_values]


@pytest.mark.parametrize("piece", ["é 0123456789abcdef0123456789 done\n", "token=abcdefg ", "key=key=", "secret Ab3dEf6hIj9kLm2nO "])
def test_long_logs_take_linear_time(piece):
    text = (piece * ((2 << 20) // len(piece))).encode()
    start = time.process_time()
    base = secrets.base_spans(text, text.lower())
    near = secrets.candidates(text, base)
    secrets.code_points(text, {x for a, _, b in base for x in (a, b)} | {x for pair in near for x in pair})
    assert time.process_time() - start < 10


def test_leaks_need_question_and_answer(spark):
    item = "Which river runs past the old stone mill? The quiet northern river does so."
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "Wholly other words about bread and garden music.")], "item_id long, text string")
    filler = prose(random.Random(5), 300)
    rows = [*ODD, (20, f"{filler} {item.upper()} {filler}", None), (21, item[:41], None), (22, filler, None)]
    found = decontamination.find_leaks(table(spark, rows), benchmark).collect()
    assert [(row.doc_id, row.item_id) for row in found] == [(20, 7)]
    assert decontamination.drop_leaks(table(spark, rows), benchmark).count() == len(rows) - 1


def test_extraction_keeps_the_article_and_drops_the_template(spark):
    page = ('<html><head><title>T</title><script>var a="<p>";</script></head><body><nav><ul><li>Home<li>Shop</ul></nav>{}'
            '<div class="cookie-notice">We use cookies</div><footer>End</footer></body></html>')
    rows = [(1, "http://a.org/1", page.format("<article><h1>A &amp; B</h1><p>one\n  <b>two</b><br>three<p>four</article>")),
            (2, "http://a.org/2", None), (3, None, ""), *[(i, f"http://b.org/{i}", page.format(
                f"<div>Issue of May</div><div>Story {i}</div>")) for i in range(10, 16)]]
    found = {row.page_id: row.text for row in html_extraction.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\none two\nthree\nfour", 2: "", 3: ""} | {i: f"Story {i}" for i in range(10, 16)}


def extracted(spark, pages):
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [row.text for row in found.orderBy("page_id").collect()]


def test_templates_are_found_within_articles_and_for_each_layout(spark):
    often = "<p>A saying that some stories repeat.</p>"
    old = "<body><article><p>Story {0}</p>{1}<div class='teaser'>Read on in print</div><p>End {0}</p></article></body>"
    new = "<body><div class='grid'><p>From our archive</p><p>Story {0}</p>{1}</div></body>"
    pages = [(old if i < 8 else new).format(i, often if i % 2 else "") for i in range(16)]
    said = "\nA saying that some stories repeat."
    assert extracted(spark, pages) == [f"Story {i}{said if i % 2 else ''}" + (f"\nEnd {i}" if i < 8 else "") for i in range(16)]


def test_copied_pages_are_no_template(spark):
    assert extracted(spark, ["<article><h1>One</h1><p>two</p></article>"] * 9) == ["One\ntwo"] * 9


@pytest.mark.parametrize(("element", "kept"), [
    ('p class="share-price"', True), ('p data-id="comment-policy"', True), ('p title="class=ad"', True), ('article class="related-news"', True),
    ('div class="adslot"', False), ('section id="discussion"', False), ('div class="wide topbar"', False),
    ('div class="commentList"', False), ('article class="comment"', False), ('div role="navigation"', False)])
def test_names_tell_parts_around_the_text(element, kept):
    page = f"<body><{element}>some text</{element.split()[0]}><p>more</p></body>"
    assert ("some text" in [block.text for block in html_extraction.slots(page)]) == kept


@pytest.mark.parametrize("piece", ["<div>x", "<div ", '<a title="x ', "<!--", "<script", "<p class='a", "</p>", "<b = "])
def test_broken_pages_are_read_once(piece):
    def seconds(size):
        start = time.process_time()
        html_extraction.slots(piece * (size // len(piece)))
        return time.process_time() - start

    assert seconds(1 << 20) < 10  # a page read anew for each tag would take hours


def labelled(spark, good, poor, label):
    rng = random.Random(6)
    rows = [*ODD, *[(i, (poor if i % 4 == 0 else good)(rng), None) for i in range(10, 410)]]
    value = (0, 1) if label == "quality" else (1, 0)
    labels = [(i, value[i % 4 != 0]) for i in range(10, 410)] + [(None, 1), (11, None)]
    return table(spark, rows), spark.createDataFrame(labels, f"doc_id long, {label} int")


@pytest.mark.parametrize("score", [quality_classifier.score_documents, toxicity.score_documents])
def test_classifiers_separate_held_out_documents(spark, score):
    label = "quality" if score is quality_classifier.score_documents else "toxic"
    marks = (lambda rng: prose(rng, 40).upper().replace(" ", "!! ")) if label == "quality" else (
        lambda rng: prose(rng, 30) + " grumblefink zortwaddle " + prose(rng, 10))  # invented insults
    documents, labels = labelled(spark, lambda rng: prose(rng, 40), marks, label)
    found = score(documents, labels).join(labels.where(f"{label} is not null"), "doc_id").where("held_out")
    right, total = found.agg(F.count_if(F.col("predicted") == F.col(label)), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total
    assert score(documents, labels.limit(0)).where("score between 0 and 1").count() == documents.count()


def test_quality_rules_count_as_stated(spark):
    documents, labels = labelled(spark, lambda rng: prose(rng, 40), lambda rng: prose(rng, 40).replace(" ", "%%% "), "quality")
    twice = "a b c d e f g h i j k l m\nx\n a b c d e\nx\nx"
    found = {row.doc_id: row for row in quality_rules.apply_rules(
        documents.unionByName(table(spark, [(900, twice, None)])), labels).collect()}
    assert tuple(found[900])[1:7] == (21, 21, 0, 2, 10, True)
    assert (found[1].n_words, found[1].base_failed, found[1].kept) == (0, True, False)
    assert sum(found[i].kept == (i % 4 != 0) for i in range(10, 410)) >= 390
