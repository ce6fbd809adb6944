import re
from collections import Counter

from ledgerflow.llm.quality import quality_rules
from tests.llm.rows import documents, odd_rows, with_clashes
from tests.llm.test_lines import near_copies_among_pages, short_pages


def rules_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def check(df, rows):
    got = quality_rules(df).collect()
    want = sorted((str((i, *rules_by_hand(t))) for i, t, *_ in rows))
    assert sorted(str(tuple(r)[:7]) for r in got) == want
    return {r.doc_id: r for r in got}


def test_odd_rows(spark):
    rows = [*odd_rows(), (20, "a b c a b c a", "x"), (21, "a a a a", "x"), (22, "a b c", "x"), (23, "# $ a\n# $ a\n\n# $ a|", "x")]
    check(documents(spark, rows), rows)
    check(with_clashes(documents(spark, rows)), rows)


def test_depleted_documents_go(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    rows = [(i, f"{menu}\nown words {i}", "x") for i in range(20)]
    rows += [(100 + i, menu + "\n" + " ".join(f"own{i}-{k}" for k in range(80)), "x") for i in range(20)]
    got = check(documents(spark, rows), rows)
    assert not any(got[i].kept for i in range(20)) and all(got[100 + i].kept for i in range(20))
    assert got[0].n_left == 3 and got[100].n_left == 80


def test_sites_of_little_but_template_go(spark):
    rows = short_pages(1000)
    got = check(documents(spark, rows), rows)
    assert not any(r.kept for r in got.values()) and {r.n_left for r in got.values()} == {8}


def test_near_copies_are_not_depleted(spark):
    rows = near_copies_among_pages()
    assert all(r.kept for r in check(documents(spark, rows), rows).values())


def test_empty_table(spark):
    assert quality_rules(documents(spark, [])).collect() == []


def test_supplied_documents(spark, sf01):
    df = spark.read.parquet(f"{sf01}/documents.parquet")
    check(df, [tuple(r) for r in df.select("doc_id", "text").collect()])
