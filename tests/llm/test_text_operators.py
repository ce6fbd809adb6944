"""Operators that read each text by itself, against plain versions of the same search."""

import hashlib
import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import language, licenses, page_text, personal_data, pieces
from tests.llm.rows import documents, odd_rows, with_clashes


@pytest.fixture(scope="module")
def texts(sf01, spark):
    return [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").collect()]


def test_languages_of_held_out_documents(spark, sf01):
    rows = language.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and len(unseen) > 200
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    rows = [(i, "the cat and the dog sat there", "a", "en") for i in range(9)] + [(20 + i, "le chat et le chien sont là", "a", "fr") for i in range(9)]
    model = language.train(with_clashes(documents(spark, rows)), F.lit(True))
    find = language.language_of(model)
    got = documents(spark, odd_rows()).select("text", find("text").alias("found")).collect()
    assert len(got) == len(odd_rows())
    for r in got:
        assert (r.found.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    for text, letters in (("½ ² 12 _", False), ("½ x", True), ("日", True)):
        assert (documents(spark, [(1, text, "a")]).select(find("text").lang_pred).first()[0] != "und") == letters
    nothing = language.language_of(language.train(documents(spark, []), F.lit(True)))
    assert documents(spark, [(1, "text", "a")]).select(nothing("text").lang_pred).first()[0] == "und"


def base_spans(text):
    """The four basic kinds by the plain patterns, without any shortcut."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1])) % 10 == 0
        if 12 <= len(digits) <= 19 and luhn:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(s, e, personal_data.KINDS[k]) for s, k, e in sorted(found)]


def test_basic_spans_match_plain_patterns(texts):
    rng = random.Random(4)
    # Made up from the characters that the patterns turn on.
    made_up = ["".join(rng.choice("a@.1 9-+()5b@.") for _ in range(60)) for _ in range(3000)]
    for text in texts + made_up + ["1.2.3.4.5.6.7.8", "a@b.c@d.e", "@b.c@d.e.", "a@b@c.de", "9" * 50_000, "." * 9999]:
        assert [x[:3] for x in personal_data.spans(text) if x[2] in personal_data.BASE] == base_spans(text)


def test_checksums_and_context():
    # A published example account number, and made-up numbers.
    kinds = lambda text: {kind: score for _, _, kind, score in personal_data.spans(text)}
    assert "iban" in kinds("send it to GB82 WEST 1234 5698 7654 32 today")
    assert "iban" not in kinds("send it to GB83 WEST 1234 5698 7654 32 today")
    assert kinds("call me on +1 212 555 0100")["phone"] > kinds("it was +1 212 555 0100")["phone"]
    assert "card_like" in kinds("my credit card 4111 1111 1111 1112") and "card_like" not in kinds("number 4111 1111 1111 1112")


def test_context_words_stand_alone():
    # Made-up numbers that fail their checksum.
    kinds = lambda text: [kind for _, _, kind, _ in personal_data.spans(text)]
    assert kinds("We discard lot 4111 1111 1111 1112") == [] == kinds("4111 1111 1111 1112 cardinals")
    assert kinds("Cards: 4111 1111 1111 1112") == ["card_like"] == kinds("4111 1111 1111 1112 (CARD)")


def test_account_numbers_end_where_their_country_says():
    # Published example account numbers, in made-up bank details.
    def found(text):
        return [text[start:end] for start, end, kind, _ in personal_data.spans(text) if kind == "iban"]

    belgian, austrian, british = "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32"
    for number in (belgian, austrian, british, belgian.replace(" ", "")):
        for after in ("", " BIC KREDBEBB", " KREDBEBB", " 2024", " 2024 EUR 100", ", BIC"):
            assert found(f"pay to {number}{after}") == [number]
    assert found(f"{belgian} {austrian} {british}") == [belgian, austrian, british]
    assert found(f"REF AB12 3456 7890 {belgian}") == [belgian]
    assert found("BE68 5390 0754 7035 BIC") == []


def test_address_parts_may_have_any_number_of_leading_zeros():
    text = "0" * 5000 + ".1.02.3 or 1.2.3.256"
    assert [x[:3] for x in personal_data.spans(text)] == [(0, 5007, "ip")]


def test_personal_data_of_odd_rows(spark, odd):
    got = personal_data.find_personal_data(with_clashes(documents(spark, odd_rows()))).collect()
    assert len(got) == len(odd_rows())
    report = personal_data.document_personal_data(spark, odd)
    source = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in report.collect():
        base = base_spans(source[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(base)


def test_pieces_equal_the_library(texts):
    import sentencepiece

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = pieces.PieceCodec(pieces.PieceTable(model_file))
    rng = random.Random(1)
    more = ["".join(rng.choice("etaoinshr. ,()'\"-ABCdé\n\t") for _ in range(200)) for _ in range(300)]
    more += ["  a\tb ", " " * 40 + "x", " ", "\n\n  \n a", "日本語 벨ゼ梦", "<s> </s> <0x41>", "x" * 300, "\U0001f600", "a \nb"]
    every = texts + more
    want = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(every)
    got = codec.encode(every)
    assert [x.tolist() for x in got] == want
    assert codec.decode(got) == every


def test_pieces_of_odd_rows(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.encode_texts(with_clashes(documents(spark, odd_rows())), model_file).collect()
    assert sorted((str(r.doc_id), str(r.decoded)) for r in rows) == sorted((str(i), str(t)) for i, t, _ in odd_rows())
    assert all((r.piece_ids is None) == (r.decoded is None) for r in rows)
    assert pieces.encode_texts(documents(spark, []), model_file).collect() == []


def test_licence_names_are_all_found(spark, texts):
    extra = ["MIT License, mit-license; CC BY and cc by-nc. GNU General Public License", "gnu general public", "", "xmit license mit licensex"]
    rows = [(i, t, "a") for i, t in enumerate(texts + extra)]
    got = {r.doc_id: r for r in licenses.scan_licenses(with_clashes(documents(spark, rows))).collect()}
    for i, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = sorted(
            (k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        )
        assert got[i].n_words == len(words)
        assert sorted((x.start, x.label) for x in got[i].found if x.named) == want


def test_licence_notice_in_a_file(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files."
    broken = "Permission was hereby granted free to any person obtaining a copy of this software"
    df = documents(spark, [(1, f"# header\n{notice}", "a"), (2, broken, "a"), *odd_rows()[:4]])
    found = {r.doc_id: [x.label for x in r.found] for r in licenses.scan_licenses(df).where("doc_id < 3 and n_words > 0").collect()}
    assert found[1] == ["mit"] and found[2] == []


def test_licence_labels_do_not_depend_on_other_texts(spark):
    short = "Permission is hereby granted, free of charge."
    others = [(10 + i, "permission is hereby granted free of it", "a") for i in range(5)]
    for rows in ([(1, short, "a")], [(1, short, "a"), *others]):
        found = {r.doc_id: [(x.label, x.start) for x in r.found] for r in licenses.scan_licenses(documents(spark, rows)).collect()}
        assert found.pop(1) == [("mit", 0)] and not any(found.values())


def only_phrases(notice):
    words = [b"other"] * len(notice.words)
    for i, phrase in notice.phrases:
        words[i : i + len(phrase)] = phrase
    return words


def test_every_notice_is_found_by_its_mandatory_phrases():
    for n, notice in enumerate(licenses.KNOWN):
        found = licenses.find_notices([b"of", b"is", *only_phrases(notice), b"free"])
        assert (notice.label, 2) in [(licenses.KNOWN[k].label, start) for k, start, _ in found], notice


def test_index_misses_no_place_of_a_passage():
    draw = random.Random(5)
    common = [b"the", b"license", b"software", b"of", b"free", b"this"]
    for _ in range(200):
        words = []
        for _ in range(draw.randrange(6)):
            words += draw.choices(common, k=draw.randrange(9)) + only_phrases(draw.choice(licenses.KNOWN))[draw.randrange(2) :]
        starts = licenses.INDEX.candidates(words)
        for n, notice in enumerate(licenses.KNOWN):
            for start in range(-len(notice.words), len(words)):
                if all(start + i >= 0 and words[start + i : start + i + len(p)] == p for i, p in notice.phrases):
                    assert start in starts[n]


def test_body_of_a_licence_without_its_opening(spark):
    body = (
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
        '# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, ...'
    )
    boost = "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying"
    got = licenses.scan_licenses(documents(spark, [(1, body, "a"), (2, boost, "a"), (3, "free software and a license", "a")])).collect()
    assert {r.doc_id: {x.label for x in r.found} for r in got} == {1: {"bsd"}, 2: {"bsl-1.0"}, 3: set()}
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_page_parts_in_unseen_layouts():
    model = page_text.train(page_text.labelled_pages())
    right = total = 0
    for page in page_text.labelled_pages(150, seed=99):
        tree = page_text.parse(page)
        content = model.marginals(tree)
        for element, _, _ in tree.texts:
            total += 1
            right += (content[element] > 0.5) == bool(tree.label[element])
    assert right >= 0.97 * total


def test_page_text(spark):
    page = (
        '<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header><a href="/">Site</a></header>'
        '<div id="cookie-banner">We use cookies</div><aside class="sidebar"><h3>Popular</h3><ul><li><a>x</a></ul></aside>'
        '<div class="post-content"><h1>Fish &amp; chips</h1><p>First<p>Second  <b>bold</b>\npart.<div class="advertisement">Buy</div>'
        '<p>Ok.</div><section class="comments"><h2>Comments</h2><div class="comment"><p>I do not agree.</p></div></section>'
        "<footer>c</footer></body></html>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<p>"), (5, "u", "<a <b <<"), (1, "u", page)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("extra"))
    got = page_text.extract_text(df).collect()
    assert [r.text for r in got if r.page_id == 1] == ["Fish & chips\nFirst\nSecond bold part.\nOk."] * 2
    assert len(got) == 6 and all(r.text == "" for r in got if r.page_id in (2, 3))


def test_pages_without_html_and_body_tags():
    model = page_text.train(page_text.labelled_pages())
    assert model.text("Just plain text of a page.") == "Just plain text of a page."
    assert model.text("<h1>Fish</h1><p>We eat fish.</p><p>And chips.</p>") == "Fish\nWe eat fish.\nAnd chips."
    assert model.text("<!DOCTYPE html><title>T</title><p>One paragraph.") == "One paragraph."
    menu = '<nav><a href="/">Home</a> <a href="/a">About</a></nav>'
    assert model.text(f"{menu}<h1>Fish</h1><p>We eat fish.</p><p>And chips.</p><footer>Copyright</footer>") == "Fish\nWe eat fish.\nAnd chips."
    assert model.text(menu) == ""


def test_marginals_equal_a_sum_over_all_states():
    model = page_text.train(page_text.labelled_pages())
    for page in ("<p>a<p>b", '<nav><a href="/">x</a></nav><article><h1>A</h1><p>Some text here.</article>', "<div><ul><li>a<li>b</ul></div>"):
        tree = page_text.parse(page)
        n, total, content = len(tree.tag), 0.0, [0.0] * len(tree.tag)
        for states in itertools.product((0, 1), repeat=n - 1):
            states = (0, *states)
            chance = 1.0
            for i, (tag, row) in enumerate(zip(tree.tag, page_text.seen(tree))):
                odds = (1.0 if tag in page_text.SECTIONS else page_text.WITNESS) * sum(model.odds.get(f, 0.0) for f in row)
                chance *= 1 / (1 + math.exp(-odds if states[i] else odds))
                if i:
                    chance *= (model.section if tag in page_text.SECTIONS else model.other)[states[tree.parent[i]]][states[i]]
            total += chance
            content = [c + chance * s for c, s in zip(content, states)]
        assert model.marginals(tree) == pytest.approx([c / total for c in content], abs=1e-9)


def test_wrong_and_rare_tags_keep_the_article():
    model = page_text.train(page_text.labelled_pages())
    menu = '<nav><a href="/">Home</a></nav>'
    for inner, text in (
        ('<p class="a"">One.<p title=it\'s>Two.', "One.\nTwo."), ("<p a = 'x>y' b>One.<p =c>Two.", "One.\nTwo."),
        ("<p>Area is <math><mi>r</mi><mo>*</mo><mi>r</mi></math> metres.", "Area is r*r metres."),
        ("<p>One.<object data=x>No film.<p>Two.", "One.No film.\nTwo."), ("<p>One.<svg><text>label</text><p>Two.", "One.\nTwo."),
        ("<p>One.<svg><title>t</title></svg> More.<p>Two.", "One. More.\nTwo."), ('<p>One <a href=x/y/>link</a>.<p>Two.', "One link.\nTwo."),
    ):
        assert model.text(f"<html><body>{menu}<article><h1>Fish</h1>{inner}</article></body></html>") == f"Fish\n{text}"


def test_no_rows(spark):
    none = documents(spark, [])
    assert personal_data.find_personal_data(none).collect() == licenses.scan_licenses(none).collect() == []
    assert page_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_supplied_pages(spark, sf001):
    for r in page_text.page_texts(spark, sf001).join(spark.read.parquet(f"{sf001}/pages.parquet"), "page_id").collect():
        article = r.html[r.html.index("<article>") : r.html.index("</article>")]
        plain = lambda text: re.sub(r"\W+", "", text)
        assert plain(r.text) == plain(page_text.parse(article).texts and "".join(t for _, t, _ in page_text.parse(article).texts))
        assert r.n_chars == len(r.text)
