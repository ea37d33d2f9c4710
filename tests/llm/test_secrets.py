"""All credentials in these tests are made up."""

import hashlib
import re

from ledgerwatch.llm import secrets

#: Made-up texts with made-up credentials.
TEXTS = [
    None, "", "nothing here", 'Password: "abc123xyz" and token=short', "AKIA" + "A1" * 10 + " x AKIASHORT",
    "é漢 " + "0123456789abcdef" * 2 + "g", "api_key=deadbeefdeadbeefdeadbeefdeadbeef secret=token: abcdefg",
    "secret=secret=abcdef", "APIKEY = 'zzzzzz' passwd:\n no", "same token=aaaaaaa", "same token=aaaaaaa",
]
ASSIGN = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(spans)), [sum(k == x[2] for x in spans) for k in ("assign", "access", "hex")]


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in secrets.secret_findings(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        joined, counts = brute(text)
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == counts, text
        assert rows[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text


def test_ledger_scans_only_what_is_new(spark):
    old = spark.createDataFrame([(1, "token=aaaaaaa"), (2, "token=aaaaaaa")], "doc_id long, text string")
    ledger = secrets.scan_unseen(old)
    assert ledger.count() == 1
    both = old.union(spark.createDataFrame([(3, "secret=bbbbbbb")], old.schema))
    new = secrets.scan_unseen(both, ledger)
    assert new.count() == 1
    assert secrets.scan_unseen(both, ledger, rule_version="2").count() == 2
    found = {r.doc_id: len(r.spans) for r in secrets.find_secrets(both, ledger.union(new)).collect()}
    assert found == {1: 1, 2: 1, 3: 1}


def test_empty_table(spark):
    assert secrets.secret_findings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
