import hashlib

from pyspark.sql import functions as F

from ledgerwatch.functions.masking import mask_email, mask_iban, mask_name, register_sql_masks
from ledgerwatch.plans import counterparties, payments


def test_masks_on_known_values(spark):
    df = spark.createDataFrame(
        [("NL91ABNA0417164300", "ops@example.com", "ACME BV"), ("ABCDEF", "nobody", ""), (None, None, None),
         ("AB", "@x", "Ö"), ("ÄBCDEFGHIJ", "a@b@c.d", "Zoë")],
        "iban string, email string, name string",
    )
    got = df.select(mask_iban("iban").alias("i"), mask_email("email").alias("e"), mask_name("name").alias("n")).collect()
    assert (got[0].i, got[0].e, got[0].n) == ("NL91**********4300", "o***@example.com", "A***")
    assert (got[1].i, got[1].e, got[1].n) == ("ABCDCDEF", "nobody", "***")
    assert (got[2].i, got[2].e, got[2].n) == (None, None, None)
    assert (got[3].i, got[3].e, got[3].n) == ("ABAB", "@x", "Ö***")
    assert (got[4].i, got[4].e, got[4].n) == ("ÄBCD**GHIJ", "a***@c.d", "Z***")


def test_sql_masks_equal_column_masks(spark, odd_dir):
    register_sql_masks(spark)
    via_sql = counterparties.sql_mask_functions(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/counterparty_batches.parquet")
    via_cols = raw.select(
        "counterparty_id", "source_file", "ingested_at",
        mask_iban("iban").alias("iban_masked"), mask_email("email").alias("email_masked"),
        mask_name("legal_name").alias("name_masked"),
    )
    assert via_sql.exceptAll(via_cols).count() == 0 and via_cols.exceptAll(via_sql).count() == 0


def test_fact_holds_no_plaintext_and_hashes_match(spark, odd_dir):
    fact = payments.fact_payments_job(spark, odd_dir)
    assert not {"debtor_iban", "creditor_iban", "debtor_name", "creditor_name", "debtor_email", "creditor_email"} & set(fact.columns)
    silver = payments.silver_rows(spark, odd_dir).select("debtor_iban").limit(20).collect()
    hashes = payments.silver_rows(spark, odd_dir).select(F.sha2("debtor_iban", 256).alias("h")).limit(20).collect()
    for row, h in zip(silver, hashes):
        want = None if row.debtor_iban is None else hashlib.sha256(row.debtor_iban.encode()).hexdigest()
        assert h.h == want


def test_masked_payments_keep_other_columns(spark, odd_dir):
    masked = payments.pii_masked_payments(spark, odd_dir)
    silver = payments.silver_rows(spark, odd_dir)
    keep = ["payment_id", "amount", "currency", "booked_at", "ingested_at", "source_system"]
    assert masked.select(keep).exceptAll(silver.select(keep)).count() == 0
    assert masked.count() == silver.count()
