from collections import Counter, defaultdict

from ledgerflow.llm.lines import drop_site_lines
from tests.llm.rows import documents, odd_rows, with_clashes

WHITE = "\t\n\x0b\x0c\r "


def by_hand(rows, share, min_texts):
    texts = defaultdict(set)
    for _, text, site in rows:
        if text is not None:
            texts[site].add(text)
    key = lambda line: line.strip(WHITE).lower()
    counts = {s: Counter(k for t in ts for k in {key(x) for x in t.split("\n")} if k) for s, ts in texts.items()}
    bad = {s: {k for k, n in c.items() if n >= min_texts and n >= share * len(texts[s])} for s, c in counts.items()}
    return sorted(
        ((i, None if t is None else "\n".join(x for x in t.split("\n") if key(x) not in bad[s])) for i, t, s in rows), key=str
    )


def result(df, **limits):
    return sorted(((r.doc_id, r.text) for r in drop_site_lines(df, **limits).collect()), key=str)


def test_menu_lines_go_and_content_stays(spark):
    rows = [(i, f"Home | About \nOwn line {i}\n\nshared by few {i // 2}", "x") for i in range(40)]
    rows += [(100 + i, f"home | about\nOther {i}", None) for i in range(6)]
    assert result(documents(spark, rows)) == by_hand(rows, 0.05, 5)
    assert (3, "Own line 3\n\nshared by few 1") in result(documents(spark, rows))
    dropped = {r.doc_id: r.lines_dropped for r in drop_site_lines(documents(spark, rows)).collect()}
    assert set(dropped.values()) == {1}


def test_copies_of_one_text_are_one_text(spark):
    rows = [(i, "the article\nwas crawled often", "x") for i in range(50)] + [(100 + i, f"page {i}", "x") for i in range(50)]
    assert result(documents(spark, rows)) == by_hand(rows, 0.05, 5)
    assert (1, "the article\nwas crawled often") in result(documents(spark, rows))


def near_copies_among_pages():
    """50 versions of one article with a word changed in each, and 50 other pages under the same menu."""
    menu = "Home | News | About us"
    article = [" ".join(f"w{line}x{k}" for k in range(12)) for line in range(8)]
    rows = []
    for i in range(50):
        changed = [line.replace(f"w{i % 8}x{i % 12} ", f"edit{i} ") for line in article]
        rows.append((i, "\n".join([menu, *changed]), "x"))
    return rows + [(100 + i, menu + "\n" + " ".join(f"page{i}x{k}" for k in range(60)), "x") for i in range(50)]


def test_near_copies_count_as_one_text(spark):
    rows = near_copies_among_pages()
    got = dict(result(documents(spark, rows)))
    assert got == {i: text.split("\n", 1)[1] for i, text, _ in rows}


def short_pages(first_id, n=200):
    """Pages with a 60-word menu and eight words of their own."""
    menu = " ".join(f"menu{k}" for k in range(60))
    return [(first_id + i, menu + "\n" + " ".join(f"p{i}x{k}" for k in range(8)), "x") for i in range(n)]


def test_pages_of_little_but_template_lose_it(spark):
    alone = dict(result(documents(spark, short_pages(1000))))
    beside = dict(result(documents(spark, short_pages(1000) + near_copies_among_pages())))
    for got in (alone, beside):
        assert all(got[i] == text.split("\n")[1] for i, text, _ in short_pages(1000))
    assert all(beside[i].count("\n") == 7 for i in range(50))


def test_text_of_common_lines_only_becomes_empty(spark):
    rows = [(0, "menu", "x")] + [(i, f"menu\nown {i}", "x") for i in range(1, 9)]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in drop_site_lines(documents(spark, rows)).collect()}
    assert got[0] == ("", 1) and got[1] == ("own 1", 1)


def test_odd_rows(spark):
    df = documents(spark, odd_rows())
    for limits in ({"share": 0.05, "min_texts": 5}, {"share": 0.01, "min_texts": 1}):
        assert result(df, **limits) == by_hand([r[:3] for r in odd_rows()], **limits)
        assert result(with_clashes(df), **limits) == by_hand([r[:3] for r in odd_rows()], **limits)
    assert drop_site_lines(with_clashes(df)).columns == [*with_clashes(df).columns, "lines_dropped"]


def test_empty_table(spark):
    assert drop_site_lines(documents(spark, [])).collect() == []


def test_supplied_documents(spark, sf01):
    df = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = [tuple(r) for r in df.select("doc_id", "text", "source").collect()]
    assert result(df) == by_hand(rows, 0.05, 5)
