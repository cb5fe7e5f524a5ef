"""Test that the exact reports match their reference SQL and that every report handles empty tables."""

import re
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.llm import jobs
from shoptrail.runtime import run_in_parallel
from shoptrail.statements import build_statement
from tests.llm.support import run_query, write_corpus
from tests.support import rows


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "benchmark_contamination", "near_duplicates"]
)
def test_report_matches_reference_sql(spark, medium_dir, name):
    assert rows(jobs.JOBS[name](spark, medium_dir)) == sorted(
        run_query(medium_dir, build_statement(name))
    )


def test_source_mix_minimizes_deviation_from_each_target(spark, medium_dir):
    by_source = jobs.source_mix(spark, medium_dir).groupBy("source", "target")
    sources = rows(by_source.agg(F.sum("taken"), F.collect_list("size")))
    assert sum(target for _, target, _, _ in sources) == pytest.approx(
        1.5 * sum(sum(sizes) for *_, sizes in sources)
    )
    for _, target, sampled_size, sizes in sources:
        subset_sums = reduce(
            lambda sums, size: sums | {total + size for total in sums}, sizes, {0}
        )
        min_error = min(abs(total - target % sum(sizes)) for total in subset_sums)
        assert target <= 2 * sum(sizes) and abs(sampled_size - target) < min_error + 1


def test_empty_tables_return_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    reports = run_in_parallel(
        spark,
        *[lambda job=job: job(spark, data_dir).collect() for job in jobs.JOBS.values()]
    )
    assert reports == [[]] * len(jobs.JOBS)


def test_cli_and_readme_example_run(spark, small_dir, tmp_path, capsys):
    main(
        ["token_export", "--data-dir", small_dir, "--output-dir", str(tmp_path)],
        jobs.JOBS,
    )
    assert any(tmp_path.glob("tokens/*.tokens"))
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(
        example.replace("/data/corpus", small_dir).replace(
            "/data/ledger", str(tmp_path / "ledger")
        ),
        {},
    )
    assert "n_documents" in capsys.readouterr().out
