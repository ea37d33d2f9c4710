from ledgerwatch.plans import loads
from ledgerwatch.sources.sinks import Warehouse

HEADER = "counterparty_id,legal_name,country_code,iban,email,risk_tier,onboarded_at,ingested_at,source_file\n"


def test_other_loads_add_nothing_twice(spark, sf_tiny, tmp_path):
    wh = Warehouse(str(tmp_path))
    for job in (loads.load_fx_rates, loads.record_lineage, loads.record_inferences):
        assert job(spark, sf_tiny, wh) > 0
        assert job(spark, sf_tiny, wh) == 0
