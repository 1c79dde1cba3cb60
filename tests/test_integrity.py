"""The schema-wide summary agrees with the individual checks, rule by rule."""

from __future__ import annotations

from marquee.operators import integrity as I
from marquee.sources.schemas import RENTAL_TABLES, table_specs
from marquee.sources.tables import read_tables


def test_summary_counts_equal_individual_checks(spark, odd):
    tables = read_tables(spark, odd, *RENTAL_TABLES)
    specs = table_specs()
    summary = {(r.table_name, r.rule): r.violations
               for r in I.validate_tables(tables, specs).collect()}
    expected = {}
    for name, df in tables.items():
        spec = specs[name]
        expected[(name, I.primary_key_rule(spec))] = I.check_primary_key(df, name, spec.key).count()
        for ref in spec.references:
            orphans = I.check_foreign_key(df, name, spec.columns[0], ref.columns[0],
                                          tables[ref.parent], ref.parent_columns[0])
            expected[(name, I.reference_rule(ref))] = orphans.count()
        if spec.rules:
            found = I.check_predicate(df, name, spec.columns[0], spec.rules).groupBy("rule").count()
            counts = {r["rule"]: r["count"] for r in found.collect()}
            for rule in spec.rules:
                expected[(name, rule.name)] = counts.get(rule.name, 0)
    assert summary == expected
    assert any(v > 0 for v in summary.values()) and any(v == 0 for v in summary.values())
