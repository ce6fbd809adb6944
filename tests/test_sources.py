import os

from ledgerflow.session import run_folder
from ledgerflow.sources.files import read_csv_text, with_line_positions


def _local(p):
    return p.split(":", 1)[1] if p.startswith("file:") else p


def test_csv_text_round_trip_details(spark):
    root = run_folder(spark, "csv_source_test")
    os.makedirs(_local(root), exist_ok=True)
    # Made-up file: padding, a tab, a quoted comma, a doubled quote, a quoted line break and empty fields.
    with open(os.path.join(_local(root), "a.csv"), "w", encoding="utf-8") as f:
        f.write('k,v\n')
        f.write(' 1,\t x \n')
        f.write('2,"a,b"\n')
        f.write('3,"say ""hi"""\n')
        f.write('4,"two\nlines"\n')
        f.write('5,\n')
    rows = [tuple(r) for r in read_csv_text(spark, root, ["k", "v"]).collect()]
    assert rows == [(" 1", "\t x "), ("2", "a,b"), ("3", 'say "hi"'), ("4", "two\nlines"), ("5", None)]


def test_line_positions_across_splits(spark):
    root = run_folder(spark, "split_positions_test")
    os.makedirs(_local(root), exist_ok=True)
    with open(os.path.join(_local(root), "big.csv"), "w", encoding="utf-8") as f:
        for i in range(20000):
            f.write(f"{i},row{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        df = read_csv_text(spark, root, ["n", "v"], header=False, multi_line=False)
        assert df.rdd.getNumPartitions() > 4
        got = {int(r.n): r.pos for r in with_line_positions(df, "pos").select("n", "pos").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i: i for i in range(20000)}


def test_json_lines_of_any_fields(spark):
    from ledgerflow.sources.files import read_json_lines
    root = run_folder(spark, "json_lines_test")
    os.makedirs(os.path.join(_local(root), "2021", "a b+c"))
    # Made-up customer records, one JSON object per line, with a nested address.
    with open(os.path.join(_local(root), "2021", "a b+c", "one%20.ndjson"), "w", encoding="utf-8") as f:
        f.write('{"first_name":"Ana","address":{"city":"Aarhus","zip":"08000"}}\r\n\n')
        f.write('{"vip":true,"first_name":"Bo"}\nnot json\n[1]\n{"first_name":"C"} {}')
    field = lambda path: f"variant_get(message, '$.{path}', 'string')"
    rows = read_json_lines(spark, root).selectExpr("src_file", field("first_name"), field("address.zip"), "message IS NULL")
    got = [tuple(r) for r in rows.collect()]
    assert {r[0] for r in got} == {"2021/a b+c/one%20.ndjson"}
    assert sorted(got, key=str) == sorted([(got[0][0], *r) for r in [
        ("Ana", "08000", False), ("Bo", None, False), *[(None, None, True)] * 4]], key=str)
