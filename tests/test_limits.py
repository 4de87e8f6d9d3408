import pytest

from coverlake.operators.enrich import fetch_with_retries, first_success
from coverlake.plans.stores import ClaimStore
from coverlake.session import cluster_conf
from coverlake.sources.feeds import split_fields
from coverlake.sources.files import MalformedFile, read_csv
from coverlake.sources.tables import SCHEMAS
from pyspark.sql import functions as F


def test_line_with_many_quotes(spark):
    line = 'a,"' + '""' * 20_000 + '",b'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert fields == ["a", '"' * 20_000, "b"]


def test_late_success_counts(spark):
    rows = [("1", a, 500, None) for a in range(1, 4)] + [("1", 4, 200, '{"industry": "x"}')]
    answers = spark.createDataFrame(rows, "company_ein string, attempt int, status int, payload string")
    assert first_success(answers).first()["industry"] == "x"
    assert first_success(answers, attempts=3).count() == 0


def test_exception_is_a_failed_attempt():
    import pandas as pd

    def fetch(key, attempt):
        if attempt == 1:
            raise TimeoutError
        return 200, '{"industry": "x"}'

    out = next(fetch_with_retries(fetch, sleep=lambda s: None)(iter([pd.DataFrame({"key": ["1"]})])))
    assert out.to_dict("records")[0]["attempts_made"] == 2


def test_partitions_follow_the_input():
    assert int(cluster_conf(1000, 100)["spark.sql.shuffle.partitions"]) == 409_600


def test_csv_files_with_other_columns_or_no_rows(spark, tmp_path):
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "one" / "b.csv").write_text("b,a\n3,4\n")
    rows, bad = read_csv(spark, str(tmp_path / "one"), on_malformed="quarantine")
    assert [tuple(r) for r in rows.collect()] == [(1, 2)] and [r.raw_line for r in bad.collect()] == ["3,4"]
    (tmp_path / "c.csv").write_text("a,b\n")
    with pytest.raises(MalformedFile):
        read_csv(spark, str(tmp_path / "c.csv"))


def test_merge_after_a_stop_between_the_writes(spark, scratch, tiny_dir):
    load = spark.read.parquet(f"{tiny_dir}/claims.parquet").limit(50).select(*SCHEMAS["claims"].fieldNames())
    load = spark.createDataFrame(load.collect(), SCHEMAS["claims"])
    store = ClaimStore(spark, scratch)
    store.deliveries.append = lambda rows: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        store.merge(load)
    again = ClaimStore(spark, scratch)
    again.merge(load)
    assert again.current.read().count() == load.select("claim_id").distinct().count()
    assert again.deliveries.read().count() == load.distinct().count()
