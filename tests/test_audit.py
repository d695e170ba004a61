"""Findings of the row audit, and reports compared with those of a warehouse copy."""

import os

from reviewlens.plans import audit


def test_findings_hold_every_broken_row(spark, sf_small, workdir):
    path = os.path.join(workdir, "findings")
    counts = {r.rule: r.violations for r in audit.stored_table_audit(spark, sf_small, path).collect()}
    written = {r.rule: r["count"] for r in spark.read.parquet(path).groupBy("rule").count().collect()}
    assert written == {rule: n for rule, n in counts.items() if n}
