import pytest

from ledgerflow.plans.pseudonyms import pseudonymize, pseudonymize_accounts

# Made-up keys and ids.
KEY, OTHER_KEY = b"0123456789abcdef", b"fedcba9876543210"
IDS = ["07-07-88-9404", "0707889404", " 0707889404 ", "07-07-889404", "", " ", None, "x", "X"]


def test_equal_ids_have_one_pseudonym(spark):
    accounts = spark.createDataFrame([(x, 1, "EUR", 2, i) for i, x in enumerate(IDS)], "cpr string, balance long, ccy string, bank_account_id long, seq long")
    person = {r.seq: r.person for r in pseudonymize(accounts, KEY).collect()}
    assert person[0] == person[1] == person[2] and person[4] == person[5]
    assert len(set(person.values())) == 6 and None not in person.values()
    alone = pseudonymize(accounts.where("seq = 1"), KEY)
    assert alone.first().person == person[0]
    assert not set(person.values()) & {r.person for r in pseudonymize(accounts, OTHER_KEY).collect()}
    plan = alone._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonymize(accounts, b"short")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_copy_keeps_all_rows_and_no_ids(spark, request, which):
    data_dir = request.getfixturevalue(which)
    copy = pseudonymize_accounts(spark, data_dir)
    assert copy.columns == ["person", "balance", "ccy", "bank_account_id", "seq"]
    assert copy.drop("person").exceptAll(spark.read.parquet(f"{data_dir}/accounts.parquet").drop("cpr")).isEmpty()
    assert copy.count() == spark.read.parquet(f"{data_dir}/accounts.parquet").count()
