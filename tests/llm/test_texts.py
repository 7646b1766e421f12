"""Encoding, token lengths, languages, fingerprints, personal data and web archives."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, corpus
from wikipulse.llm import archives, bpe, fingerprints, language, personal_data, token_counts
from wikipulse.llm.personal_examples import labelled_examples
from wikipulse.session import fresh_dir

# Made up for the test: two artificial languages with their own syllables.
SYLLABLES = {"aa": ["ka", "mo", "tu", "ri"], "bb": ["sch", "ein", "ung", "ber"]}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [r[1] for r in corpus()] + ["<|endoftext|>a b<|startoftext|>", "É́ ΑΣ it's I'LL don't!!! 𝔘𝔫 İx ½²", "a" * 2000, "x​y ﻿­ z"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in bpe.encode_documents(rows, path).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_fragments_join_to_the_word_and_cut_only_unseen_pairs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe.WordEncoder(f.read())
    parts = encoder.fragments("thezqxqjword")
    assert "".join(parts) == "thezqxqjword" and len(parts) > 1


def test_words_of_common_length_are_encoded_in_one_piece(monkeypatch):
    """Cutting a word takes about as long as encoding it; only long words gain from it."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe.WordEncoder(f.read())
    cut, fragments, texts = [], encoder.fragments, ["thezqxqjword", "Größe,", "a\x7fb", "zqxqj" * 40]
    monkeypatch.setattr(encoder, "fragments", lambda word: cut.append(word) or fragments(word))
    whole = [encoder.encode(t) for t in texts]
    assert cut == ["zqxqj" * 40]
    monkeypatch.setattr(bpe, "_SHORT", 0)
    encoder.forget()
    assert [encoder.encode(t) for t in texts] == whole


def test_context_table_matches_a_loop(spark):
    lengths = [0, 0, 3, 3, 5, 1023, 1024, 5000, 2049]
    for row in token_counts.context_table(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect():
        limit = row.n_tokens
        assert row.documents == lengths.count(limit)
        assert row.documents_within == sum(n <= limit for n in lengths) == len(lengths) - row.documents_over
        assert row.tokens_truncated_to == sum(min(n, limit) for n in lengths)
        assert row.tokens_lost == sum(lengths) - row.tokens_truncated_to
        assert row.share_within == pytest.approx(row.documents_within / len(lengths))


def test_token_lengths_count_whole_texts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = [r.n_tokens for r in token_counts.token_lengths(docs, path).collect()]
    assert len(lengths) == docs.count() and min(lengths) == 0 and max(lengths) >= 3000


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(3, 30))), lang)
            for i in range(120) for lang in SYLLABLES]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !!", "bb"), (902, "kamo", None)], "doc_id long, text string, lang string")
    model = language.train(table.where(~language.held_out()))
    found = {(r.doc_id, r.lang): r for r in language.predict(table, model).where(language.held_out() | F.expr("doc_id >= 900")).collect()}
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for (doc, _), r in found.items() if doc < 900)
    assert found[900, "aa"].lang_pred == found[901, "bb"].lang_pred == "und"
    assert language.train(table.where("doc_id < 0")) is None
    assert {r.lang_pred for r in language.predict(table, None).collect()} == {"und"}


def test_unknown_languages_and_junk_are_unfamiliar(spark):
    rng = random.Random(6)

    def text(syllables, words):
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))

    model = language.train(spark.createDataFrame([(text(s, 300), lang) for _ in range(40) for lang, s in SYLLABLES.items()], "text string, lang string"))
    # Made up for the test: a third artificial language and random letters.
    strange = [text([" wyx", "qop", "lzy", "fid"], 60), "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), "Γειά σου Κόσμε, τι κάνεις σήμερα"]
    clean = [text(s, n) for s in SYLLABLES.values() for n in (1, 2, 5, 60)]
    found = language.predict(spark.createDataFrame([(t,) for t in strange + clean], "text string"), model).collect()
    assert {r.text for r in found if not r.familiar} == set(strange)
    assert {r.lang_pred for r in found} == set(SYLLABLES)


def test_every_word_counts_in_a_fingerprint(spark):
    rng = random.Random(7)
    words = [f"w{rng.randrange(5000)}" for _ in range(600)]
    texts = [words[:k] + ["changed"] + words[k + 1:] for k in range(600)] + [["more"] * 9 + words]
    short = [(words[k:k + 15], words[k:k + 16]) for k in range(100)]
    pairs = [(" ".join(a), " ".join(b)) for a, b in [(words, t) for t in texts] + short]
    a, b = fingerprints.anchors(F.col("a")), fingerprints.anchors(F.col("b"))
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", a.alias("x"), b.alias("y")).select(
        "a", "b", fingerprints.likeness(F.col("x"), F.col("y")).alias("near"), (fingerprints.as_text(F.col("x")) == fingerprints.as_text(F.col("y"))).alias("same")).collect()
    long = [r for r in found if len(r.a) > 1000]
    assert len(long) == 601 and not any(r.same for r in long) and all(0.9 < r.near < 1 for r in long)
    assert sum(r.near for r in found if len(r.a) < 1000) / 100 > 0.5


def test_fingerprints_of_edited_and_next_texts(docs):
    rows = sorted(corpus(), key=lambda r: (r[0] is None, -(r[0] or 0)))
    following = {a[0]: b[1] or "" for a, b in zip(rows, rows[1:] + rows[:1], strict=True)}
    by_text = {}
    for r in fingerprints.compare_with_edits(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        if r.doc_id in (0, 7, 14):  # beside ids in use twice, whose order depends on a hash
            continue
        half = r.n_chars // 2
        edited = (r.text or "")[:r.n_chars - half] + following[r.doc_id][:half]
        assert r.n_chars == len(r.text or "") and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert by_text.setdefault(r.text or "", r.fingerprint) == r.fingerprint


# Invented personal data, in forms that the patterns take or must refuse.
SAMPLES = ["mail jo.x@a-b.example.org, x@y, a@b.c%d@e.f", "at 10.0.0.255 or 1.2.3.256 or 1.2.3.4.5 and 00012.1.1.1", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
           "call +1 (555) 010-2485. or +12 or +1 555 010 2485 0000 0000", "9" * 5000 + "." * 3, "", None, "no numbers here"]


def _plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            checked = sum(d if i % 2 == 0 else d * 2 // 10 + d * 2 % 10 for i, d in enumerate(reversed(digits)))
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and (not 13 <= len(digits) <= 19 or checked % 10)):
                continue
            yield kind, *m.span()


def test_personal_data(spark):
    table = spark.createDataFrame(list(enumerate(SAMPLES)), "doc_id long, text string")
    field = personal_data.train(labelled_examples())
    for row in personal_data.find_personal_data(table, field).collect():
        plain = list(_plain_spans(SAMPLES[row.doc_id] or ""))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in plain) for k in personal_data.KINDS]
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in plain)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert set(text.split(",")) <= set(row.spans.split(","))


def test_field_learns_spans_that_no_pattern_finds():
    rng = random.Random(4)

    def sample():  # invented numbers: an address written with at signs apart from plain counts
        name, n = "".join(rng.choices("abcdef", k=5)), rng.randint(100, 999)
        text = f"reach {name}@host{n} or order {n} items"
        return text, [("email", 6, 6 + len(f"{name}@host{n}"))]

    field = personal_data.train([sample() for _ in range(80)])
    right = 0
    for text, spans in (sample() for _ in range(40)):
        runs = personal_data.marked_runs(text)
        labels = personal_data.decode(field, [personal_data.features(text, r) for r in runs])
        right += personal_data._added(text, runs, labels, []) == spans
    assert right >= 38


# Invented personal data in forms that no pattern takes, each between bars.
UNUSUAL = ["you can reach our office at |555-010-2485| until noon", "Please phone |030 5550102| tomorrow", "her number is |555 010 7788| I think", "tel. |0171/555010|, ask for Kim",
           "send it to |root@localhost| today", "questions go to |kim at example dot org| please", "or |sam.lee [at] example [dot] com| for help", "the log shows |2001:db8:85a3:12::7| twice",
           "she paid with |4111.1111.1111.1111| in May", "mail |admin@intranet| about it"]
HARMLESS = ["it opened in 1998 with 250 seats", "order 48213377 has 12 items", "on 2024-05-17 at 10:30 we met", "version 3.11.4 of the tool", "she looked at the small dot above", "pages 120-134 and 7,500 people"]


def test_field_finds_forms_that_the_patterns_miss():
    field = personal_data.train(labelled_examples())

    def added(text):
        runs = personal_data.marked_runs(text)
        known = personal_data.pattern_spans(text)
        return [text[a:b] for _, a, b in personal_data._added(text, runs, personal_data.decode(field, [personal_data.features(text, r) for r in runs]), known)]

    assert not any(personal_data.pattern_spans(t.replace("|", "")) for t in UNUSUAL)
    found = [added(t.replace("|", "")) == [t.split("|")[1]] for t in UNUSUAL]
    assert sum(found) >= 8, [(t, added(t.replace("|", ""))) for t in UNUSUAL]
    assert not any(map(added, HARMLESS)), [added(t) for t in HARMLESS]


def _arc(version, captures):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    extra = {1: "", 2: " 200 - - 0 x.arc"}[version]
    block = f"{version} 0 test\n{fields}\n\n".encode()
    yield f"filedesc://x.arc 0.0.0.0 20260101000000 text/plain{extra} {len(block)}\n".encode() + block
    for url, date, body in captures:
        yield f"{url} 192.0.2.1 {date} text/html{extra} {len(body)}\n".encode() + body + b"\n"


def test_arc_members_hold_any_number_of_records():
    captures = [("http://a.test/", "20260101120000", b"one\n\nhttp://x 1 2 3 4\n"), ("http://b.test/x y", "20260102120000", b""), ("http://c.test/", "20260103120000", b"three")]
    for version in (1, 2):
        records = list(_arc(version, captures))
        for data in (b"".join(map(archives.gzip_member, records)), archives.gzip_member(b"".join(records)), b"".join(records)):
            assert [(n, h["URL"], h["Archive-date"], block) for n, h, block in archives.parse_arc(data)] == [(n, *c) for n, c in enumerate(captures, 1)]


def test_arc_files_become_warc_files(spark):
    head = b"HTTP/1.1 200 OK\r\nX-Rank: %d\r\n\r\n"
    same, odd = b"s" * 200, "né\r\n\r\nWARC/1.1\r\n\0".encode() * 20
    captures = {1: [("http://a.test/", "20260101120000", head % 5 + same), ("http://b.test/x y", "20260102", head % 2 + same), ("http://c.test/", "20260101120000", b"tiny")],
                2: [("http://d.test/", "20260103120000", head % 9 + same), ("http://e.test/", "20260101120000", head % 7 + odd), ("http://f.test/", "20260101120000", b"tiny")]}
    source, target = fresh_dir(spark, "arc"), fresh_dir(spark, "warc")
    files = [(bytearray(b"".join(map(archives.gzip_member, _arc(v, c)))),) for v, c in captures.items()]
    archives.write_files(spark.createDataFrame(files, "content binary"), source)
    archives.convert_arc(spark, source, target, rank_field="X-Rank")
    found = {r.url: r for r in archives.read_warc(spark, target).collect()}
    assert len(found) == 6
    for url, _, body in captures[1] + captures[2]:
        payload = body.partition(b"\r\n\r\n")[2] or body
        assert (found[url].payload_bytes, found[url].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    first = found["http://b.test/x y"]
    assert first.date == "2026-01-02T00:00:00Z"
    assert {u for u, r in found.items() if r.record_type == "revisit"} == {"http://a.test/", "http://d.test/"}
    assert found["http://a.test/"].refers_to == found["http://d.test/"].refers_to == first.record_id


def test_pipeline_stages_keep_clean_documents(spark):
    import corpus_pipeline
    rows = [(0, "ka mo tu ri ka tu mo ri ri", "aa", "s", 1), (1, "123", "aa", "s", 3), (2, "ka mo tu ri ka tu mo ri ri\nmo mo ka tu", "aa", "s", 1), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spoken = corpus_pipeline.in_some_language(spark, docs, "")
    assert {r.doc_id for r in spoken.collect()} == {0, 2}
    lines = corpus_pipeline.with_unique_lines(spark, spoken, "")
    assert {(r.doc_id, r.text, r.n_chars) for r in lines.collect()} == {(0, rows[0][1], 26), (2, "mo mo ka tu", 11)}
    assert lines.columns == docs.columns
